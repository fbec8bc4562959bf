-- load_employment: reference result in DuckDB SQL over the raw feeds.
SELECT DISTINCT * FROM employment
