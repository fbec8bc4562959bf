-- region_population: reference result in DuckDB SQL over the raw feeds.
SELECT CAST(sum(population2019) AS BIGINT) AS population FROM population
WHERE state = {{state}} AND county IN {{suffixed_names}}
