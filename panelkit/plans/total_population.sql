-- total_population: reference result in DuckDB SQL over the raw feeds.
SELECT CAST(sum(population2019) AS BIGINT) AS total_population FROM population
