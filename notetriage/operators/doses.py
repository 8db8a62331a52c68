"""Extract previously received radiation doses from patient notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notetriage.functions.text import sentences
from notetriage.operators.scoring import Classifier
from notetriage.operators.versions import current_versions_where

# A dose in gray, such as "50.4 gy", optionally followed by a fraction count, such as "in 28 fx" or "/28 fractions".
_DOSE_PATTERN = r"(?=[0-9])(?<![0-9.])([0-9]{1,3}(?:\.[0-9]{1,2})?) ?[gG][yY](?!\p{L})"
_COURSE_PATTERN = (
    rf"{_DOSE_PATTERN}(?: in ([0-9]{{1,2}}) fx|/([0-9]{{1,2}}) fractions)?"
)


def extract_doses(text: Column) -> Column:
    """Extract the doses in a text as an array of ``struct<dose_cgy, fractions>``. ``fractions`` is null if not stated."""

    def parse_course(mention: Column) -> Column:
        gray, *fraction_counts = (
            F.regexp_extract(mention, _COURSE_PATTERN, group) for group in (1, 2, 3)
        )
        centigray = (gray.cast("decimal(5, 2)") * 100).cast("int")
        return F.struct(
            centigray.alias("dose_cgy"),
            F.concat(*fraction_counts).try_cast("int").alias("fractions"),
        )

    return F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(_COURSE_PATTERN), 0), parse_course
    )


def build_dose_history(notes: DataFrame, classifier: Classifier) -> DataFrame:
    """Return one row per patient and distinct ``(dose_cgy, fractions)`` in their current document versions.

    A dose is included if its sentence, scored on its own, is classified as prior treatment. This excludes
    planned doses and those of relatives. ``n_documents`` counts the documents that mention the dose, and
    ``first_doc_id`` is the earliest of them (null dates last). ``total_cgy`` sums the patient's deduplicated
    rows, so repeated mentions are not double counted.

    Only documents with a dose are shuffled, and only sentences with a dose are scored. Courses are aggregated
    before the per-patient window to limit skew: a placeholder patient id adds only one row per distinct course.
    """
    has_dose = F.col("text").rlike(_DOSE_PATTERN)
    current_notes = current_versions_where(notes, has_dose).filter(
        F.col("pt_id").isNotNull()
    )
    note_sentences = current_notes.select(
        "pt_id", "doc_id", "doc_date", F.explode(sentences(F.col("text"))).alias("text")
    )
    prior_treatments = classifier.classify(
        note_sentences.filter(has_dose), "parsed_text"
    ).filter(F.col("predicted_label") == 1)
    dose_mentions = prior_treatments.select(
        "pt_id", "doc_id", "doc_date", F.inline(extract_doses(F.col("text")))
    ).distinct()
    first_doc_id = F.min(F.struct(F.col("doc_date").isNull(), "doc_date", "doc_id"))[
        "doc_id"
    ]
    courses = dose_mentions.groupBy("pt_id", "dose_cgy", "fractions").agg(
        F.count("*").alias("n_documents"), first_doc_id.alias("first_doc_id")
    )
    return courses.withColumn(
        "total_cgy", F.sum("dose_cgy").over(Window.partitionBy("pt_id"))
    )
