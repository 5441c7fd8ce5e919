"""DuckDB SQL that states what each profiling query returns. The tests hold the queries to it."""

_MEASURE_COLUMNS = ("age", "bmi", "hba1c_level", "blood_glucose_level")
_NUMERIC_COLUMNS = (*_MEASURE_COLUMNS, "hypertension", "heart_disease", "diabetes")
_QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    """One row per screening and column, with its `measure` name and its value `v`, null unless finite."""
    selects = (
        f"""SELECT screening_id, diabetes, '{name}' AS measure, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS v
            FROM diabetes_screenings"""
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


MEASURE_VALUES = f"(SELECT * FROM {_unpivot_sql(_MEASURE_COLUMNS)} WHERE v IS NOT NULL)"

DESCRIBE_NUMERIC = f"""
    SELECT measure AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
           {_QUARTILES}, max(v) AS maximum
    FROM {_unpivot_sql(_NUMERIC_COLUMNS)} GROUP BY ALL
"""

BOX_STATS = f"""
    SELECT measure, diabetes, count(*) AS n, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
           max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
          FROM {MEASURE_VALUES}
          JOIN (SELECT measure, diabetes, {_QUARTILES} FROM {MEASURE_VALUES} GROUP BY ALL) USING (measure, diabetes))
    GROUP BY ALL
"""

HISTOGRAMS = f"""
    WITH spans AS (
        SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM {MEASURE_VALUES} GROUP BY ALL
    )
    SELECT b.measure, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
           lo + (bin + 1) * (hi - lo) / 10 AS bin_high, count(v) AS n
    FROM (SELECT *, unnest(range(10)) AS bin FROM spans) b
    LEFT JOIN {MEASURE_VALUES} m ON m.measure = b.measure AND least(floor(10 * (v - lo) / (hi - lo)), 9) = bin
    GROUP BY ALL
"""

DENSITY_CURVES = f"""
    WITH spans AS (
        SELECT measure, stddev_samp(v) * count(*) ** (-0.2) AS h, min(v) AS lo, max(v) AS hi
        FROM {MEASURE_VALUES} GROUP BY ALL HAVING lo < hi
    ), grid AS (
        SELECT measure, h, point, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM spans)
    )
    SELECT measure, point, x, if(d < 1e-12, 0, d) AS density
    FROM (SELECT measure, point, x, avg(exp(-0.5 * ((x - v) / h) ** 2) / (h * sqrt(2 * pi()))) AS d
          FROM grid JOIN {MEASURE_VALUES} USING (measure) GROUP BY ALL)
"""

CORRELATION_AND_TREND = f"""
    SELECT x.measure AS x_column, y.measure AS y_column, count(x.v + y.v) AS n,
           nullif(corr(y.v, x.v), 'NaN') AS correlation, nullif(regr_slope(y.v, x.v), 'NaN') AS slope,
           nullif(regr_intercept(y.v, x.v), 'NaN') AS intercept
    FROM {_unpivot_sql(_NUMERIC_COLUMNS)} x JOIN {_unpivot_sql(_NUMERIC_COLUMNS)} y USING (screening_id) GROUP BY ALL
"""

CLASS_BALANCE = """
    SELECT column_name, class_value, n, n / sum(n) OVER whole AS share,
           sum(n) OVER whole / (count(*) OVER whole * n) AS balanced_weight,
           max(n) OVER whole / min(n) OVER whole AS imbalance_ratio, imbalance_ratio > 1.5 AS imbalanced
    FROM (SELECT column_name, class_value, count(*) AS n
          FROM (UNPIVOT (SELECT diabetes::TEXT AS diabetes, gender, smoking_history FROM diabetes_screenings)
                ON COLUMNS(*) INTO NAME column_name VALUE class_value)
          GROUP BY ALL)
    WINDOW whole AS (PARTITION BY column_name)
"""

CROSSTAB_SHARES = """
    WITH taken AS (
        SELECT unnest([diabetes::TEXT, 'All']) AS outcome, gender FROM diabetes_screenings
        WHERE diabetes IS NOT NULL AND gender IS NOT NULL
    )
    SELECT outcome, g.gender, count(*) FILTER (t.gender = g.gender) AS n, n / count(*) AS row_share,
           n / (SELECT count(*) / 2 FROM taken) AS total_share
    FROM taken t, (SELECT DISTINCT gender FROM taken) g GROUP BY 1, 2
"""

COLUMN_PROFILE = """
    SELECT column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS "nulls",
           coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS non_nulls, count(v) AS distinct_values,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT column_name, v, count(*) AS n
          FROM lab_results UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE line_no))) GROUP BY ALL)
    GROUP BY ALL
"""

MISSING_VALUE_PROFILE = """
    SELECT column_name,
           CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(cell.kind) END AS data_type,
           count(*) FILTER (cell.v IS NULL) AS "nulls", count(*) FILTER (is_blank) AS blanks,
           count(*) FILTER (NOT is_blank) AS filled
    FROM (SELECT *, if(cell.kind = 'DOUBLE', cell.v LIKE '%nan', trim(cell.v, ' ') = '') AS is_blank
          FROM (UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'v': COLUMNS(*)::TEXT} FROM lab_orders)
                ON COLUMNS(*) INTO NAME column_name VALUE cell))
    GROUP BY ALL
"""
