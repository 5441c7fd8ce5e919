"""Extract sexual history form answers, which are stored as an array of (question, response_type) structs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.lists import array_find_first

# Output column name to question text. Spelling and whitespace must match the form exactly.
RISK_QUESTIONS = {
    "incarcerated": "Been incarcerated into jail",
    "exchanged_sex": "Exchanged sex for  money/material goods",
    "sti_history": "History of an STI",
    "injected_drugs": "Injected recreational drugs",
    "transfusions": "Received blood transfusions",
    "unprotected_sex": "Unprotected sex without a condom",
}


def get_first_response(answers: Column, question: str) -> Column:
    """Return the first response to a question in array order, even if it is null."""
    return array_find_first(answers, lambda answer: answer["question"] == question)[
        "response_type"
    ]


def concat_responses(answers: Column, question: str) -> Column:
    """Concatenate a question's non-null responses with spaces, in array order. Return null if there are none."""
    matching_answers = F.filter(
        answers,
        lambda answer: (answer["question"] == question)
        & answer["response_type"].isNotNull(),
    )
    return F.when(
        F.size(matching_answers) > 0,
        F.array_join(matching_answers["response_type"], " "),
    )


def pivot_risk_answers(visits: DataFrame) -> DataFrame:
    """Return one row per form that has answers, with one column per risk question."""
    answers = F.col("sexual_history.answers")
    response_cols = [
        concat_responses(answers, question).alias(name)
        for name, question in RISK_QUESTIONS.items()
    ]
    return visits.where(F.size(answers) > 0).select(
        "patient_id", "site_id", "person_id", *response_cols
    )
