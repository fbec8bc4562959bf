-- load_population: reference result in DuckDB SQL over the raw feeds.
SELECT * FROM population
