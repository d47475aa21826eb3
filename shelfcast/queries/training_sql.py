"""Partial DuckDB reference SQL for the training jobs. Fitted values are tested against NumPy instead."""

from shelfcast.queries import shared_sql as sql

# Training and validation row counts for ``boosted_tuning_run``.
TUNING_SIZES = f"""
WITH {sql.DAILY},
aged AS (SELECT max(date) OVER () - date AS age, row_number() OVER ({sql.SERIES_WINDOW}) AS place FROM known)
SELECT count(*) FILTER (age >= 56 AND place > 42) AS n_train, count(*) FILTER (age BETWEEN 28 AND 55) AS n_validation
FROM aged"""

# Expected output of ``refit_models_incremental``, excluding the prediction column.
REFITTED_DAYS = f"""
WITH {sql.MERGED}
SELECT id, max(date) + unnest(range(1, 29))::INT AS date, count(*) AS n_values
FROM merged WHERE sales IS NOT NULL GROUP BY id"""
