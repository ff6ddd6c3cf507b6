"""Answer a table of saved questions, each with its own measures, attributes and slicers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nightledger.plans.market import Market, split_attributes
from nightledger.plans.measures import evaluate_measures, get_required_totals
from nightledger.runtime import union_all

# Each question adds its own query plan, so the number of questions must be capped.
MAX_QUESTIONS = 200

_ANSWER_SCHEMA = "question_id BIGINT, members ARRAY<STRING>, measure STRING, value DOUBLE, problem STRING"


def answer_questions(market: Market, questions: DataFrame) -> DataFrame:
    """Return one row per question, group and measure; ``members`` holds the group keys as strings.

    A question with no measures or an unknown name yields one row with the error in ``problem``
    and does not affect the others. Slicer values are cast to their attribute's type, and match
    nothing if they are null or the cast fails. Repeated names are deduplicated.
    """
    if questions.count() > MAX_QUESTIONS:
        raise ValueError(f"ask at most {MAX_QUESTIONS} questions at a time")
    spark = questions.sparkSession
    answers = [spark.createDataFrame([], _ANSWER_SCHEMA).limit(0)]
    for question in questions.collect():
        if error := _get_validation_error(question):
            answer = spark.range(1, numPartitions=1).select(
                F.lit(error).alias("problem")
            )
        else:
            answer = _answer_question(market, question)
        answers.append(answer.withColumn("question_id", F.lit(question.question_id)))
    return union_all(answers)


def _get_validation_error(question: Row) -> str | None:
    slicer_attributes = (
        slicer and slicer.attribute for slicer in question.slicers or ()
    )
    try:
        get_required_totals(question.measures or ())
        split_attributes(map(str, [*(question.attributes or ()), *slicer_attributes]))
    except ValueError as error:
        return str(error)
    return None


def _answer_question(market: Market, question: Row) -> DataFrame:
    measures = list(dict.fromkeys(question.measures))
    group_keys = list(dict.fromkeys(question.attributes or ()))
    slicer_values = defaultdict(list)
    for name, raw_value in question.slicers or ():
        dimension = market.dates if split_attributes([name])[1] else market.listings
        slicer_values[name].append(
            F.lit(raw_value).try_cast(dimension(name).schema[name].dataType)
        )

    members = F.array(*(F.col(name).cast("string") for name in group_keys)).alias(
        "members"
    )
    measure_cols = (F.col(name).cast("double") for name in measures)
    wide_df = evaluate_measures(
        market.sliced(**slicer_values), measures, group_keys
    ).select(members, *measure_cols)
    return wide_df.unpivot("members", measures, "measure", "value")
