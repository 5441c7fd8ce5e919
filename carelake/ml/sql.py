"""DuckDB SQL that states what the modelling queries with a closed form return. The tests hold the queries to it."""

from carelake.profiling.sql import MEASURE_VALUES

_VALID_SCREENINGS = """(
    SELECT * FROM diabetes_screenings
    WHERE isfinite(age + hypertension + heart_disease + bmi + hba1c_level + blood_glucose_level)
      AND gender IS NOT NULL AND smoking_history IS NOT NULL
)"""
_LABELLED_SCREENINGS = f"(SELECT * FROM {_VALID_SCREENINGS} WHERE diabetes IN (0, 1))"

_FEATURE_VALUES = f"""(
    SELECT screening_id, diabetes, unnest(range(15)) AS feature, unnest(
        [age, hypertension, heart_disease, bmi, hba1c_level, blood_glucose_level]
        || [(smoking_history = s)::DOUBLE FOR s IN ['No Info', 'current', 'ever', 'former', 'never', 'not current']]
        || [(gender = g)::DOUBLE FOR g IN ['Female', 'Male', 'Other']]) AS v
    FROM {_VALID_SCREENINGS}
)"""

_RULE_PREDICTIONS = f"""(
    SELECT screening_id, diabetes, unnest(['age', 'bmi', 'glucose', 'hba1c']) AS model,
           unnest([age > 45, bmi >= 30, blood_glucose_level >= 126, hba1c_level >= 6.5])::INT AS predicted
    FROM {_LABELLED_SCREENINGS}
)"""

_THRESHOLDS = f"""(
    SELECT measure AS score_name, v AS threshold, (sum(sum(diabetes)) OVER downwards)::BIGINT AS tp,
           (sum(sum(1 - diabetes)) OVER downwards)::BIGINT AS fp,
           sum(sum(diabetes)) OVER (PARTITION BY measure) AS ones,
           sum(sum(1 - diabetes)) OVER (PARTITION BY measure) AS zeros
    FROM {MEASURE_VALUES} WHERE diabetes IN (0, 1) GROUP BY measure, v
    WINDOW downwards AS (PARTITION BY measure ORDER BY v DESC) QUALIFY ones > 0 AND zeros > 0
)"""


def _z_score_sql(column: str) -> str:
    return f"""if(isfinite({column}), {column} - (SELECT avg({column}) FROM {_LABELLED_SCREENINGS}), NULL)
               / (SELECT coalesce(nullif(stddev_pop({column}), 0), 1) FROM {_LABELLED_SCREENINGS})"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


ENCODE_SCREENINGS = """
    SELECT screening_id, if(smoking_history = 'No Info', 1, 0) AS smoking_no_info,
           if(smoking_history = 'current', 1, 0) AS smoking_current, if(smoking_history = 'ever', 1, 0) AS smoking_ever,
           if(smoking_history = 'former', 1, 0) AS smoking_former, if(smoking_history = 'never', 1, 0) AS smoking_never,
           if(smoking_history = 'not current', 1, 0) AS smoking_not_current,
           if(gender = 'Female', 1, 0) AS gender_female, if(gender = 'Male', 1, 0) AS gender_male,
           if(gender = 'Other', 1, 0) AS gender_other,
           if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code,
           if(smoking_history IS NULL, NULL, dense_rank() OVER (ORDER BY smoking_history) - 1)::INT AS smoking_code,
           if(smoking_history = 'No Info',
              coalesce((SELECT smoking_history FROM diabetes_screenings WHERE smoking_history <> 'No Info'
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'No Info'),
              smoking_history) AS smoking_imputed
    FROM diabetes_screenings
"""

STANDARDIZE_FEATURES = f"""
    SELECT screening_id, {_z_score_sql("age")} AS age_z, {_z_score_sql("bmi")} AS bmi_z, {_z_score_sql("hba1c_level")} AS hba1c_z,
           {_z_score_sql("blood_glucose_level")} AS glucose_z
    FROM diabetes_screenings
"""

NAIVE_BAYES_SCORES = f"""
    WITH known AS (SELECT * FROM {_FEATURE_VALUES} WHERE diabetes IN (0, 1)),
    normals AS (
        SELECT diabetes AS class, feature, avg(v) AS centre,
               var_pop(v) + 1e-9 * (SELECT max(s) FROM (SELECT var_pop(v) AS s FROM known GROUP BY feature)) AS spread
        FROM known GROUP BY 1, 2
    )
    SELECT *, (log_odds > 0)::INT AS prediction FROM (
        SELECT screening_id,
               (SELECT ln(sum(diabetes) / sum(1 - diabetes)) FROM {_LABELLED_SCREENINGS})
                   + sum((0.5 - class) * (ln(spread) + (v - centre) ** 2 / spread)) AS log_odds
        FROM {_FEATURE_VALUES} JOIN normals USING (feature) WHERE diabetes IS NULL GROUP BY screening_id
    )
"""

CLASSIFICATION_REPORT = f"""
    WITH per_class AS (
        SELECT model, class::TEXT AS report_row, {_safe_divide_sql("correct", "chosen")} AS "precision",
               {_safe_divide_sql("correct", "support")} AS recall, {_safe_divide_sql("2 * correct", "chosen + support")} AS f1, support
        FROM (SELECT model, class, count(*) FILTER (predicted = class AND diabetes = class) AS correct,
                     count(*) FILTER (predicted = class) AS chosen, count(*) FILTER (diabetes = class) AS support
              FROM (SELECT *, unnest([0, 1]) AS class FROM {_RULE_PREDICTIONS}) GROUP BY ALL)
    )
    SELECT * FROM per_class
    UNION ALL
    SELECT model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class GROUP BY model
    UNION ALL
    SELECT model, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT
    FROM per_class GROUP BY model
"""

COMPARE_AND_VOTE = f"""
    WITH voters AS (
        SELECT model FROM {_RULE_PREDICTIONS} GROUP BY model
        ORDER BY count(*) FILTER (predicted = diabetes) DESC, model LIMIT 3
    ), confusion AS (
        SELECT model, count(*) FILTER (predicted = 1 AND diabetes = 1) AS tp,
               count(*) FILTER (predicted = 1 AND diabetes = 0) AS fp,
               count(*) FILTER (predicted = 0 AND diabetes = 1) AS fn,
               count(*) FILTER (predicted = 0 AND diabetes = 0) AS tn
        FROM (SELECT * FROM {_RULE_PREDICTIONS}
              UNION ALL
              SELECT screening_id, diabetes, 'vote', mode(predicted) FROM {_RULE_PREDICTIONS} JOIN voters USING (model)
              GROUP BY ALL)
        GROUP BY model
    ), measured AS (
        SELECT *, {_safe_divide_sql("tp + tn", "tp + fp + fn + tn")} AS accuracy, {_safe_divide_sql("tp", "tp + fp")} AS "precision",
               {_safe_divide_sql("tp", "tp + fn")} AS recall, {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
               (accuracy + "precision" + recall + f1) / 4 AS mean_score
        FROM confusion
    )
    SELECT *, row_number() OVER (ORDER BY mean_score DESC, model) = 1 AS best FROM measured
"""

ROC_CURVE = f"""
    SELECT * EXCLUDE slice, sum(slice) OVER (PARTITION BY score_name) AS area
    FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER downwards) * (tpr + lag(tpr, 1, 0) OVER downwards) / 2 AS slice
          FROM (SELECT score_name, threshold, tp, fp, tp / ones AS tpr, fp / zeros AS fpr FROM {_THRESHOLDS})
          WINDOW downwards AS (PARTITION BY score_name ORDER BY threshold DESC))
"""

PRECISION_RECALL_CURVE = f"""
    SELECT score_name, threshold, tp, fp, p AS "precision", r AS recall,
           sum(slice) OVER (PARTITION BY score_name) AS area, ones / (ones + zeros) AS baseline
    FROM (SELECT *, (r - lag(r, 1, 0) OVER downwards) * (p + lag(p, 1, 1) OVER downwards) / 2 AS slice
          FROM (SELECT *, tp / (tp + fp) AS p, tp / ones AS r FROM {_THRESHOLDS})
          WINDOW downwards AS (PARTITION BY score_name ORDER BY threshold DESC))
"""
