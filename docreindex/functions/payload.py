"""Model-payload builders over the ``esDocument`` body.

Each function takes the body Column and returns a Column, so the whole payload
is one projection evaluated in the JVM.  Missing values take the defaults the
model expects: ``''`` for text, ``0`` for months, ``false`` for the current
flag and ``[]`` for absent lists; a null element of a struct list becomes an
entry of defaults.  Order and duplicates are always kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docreindex.functions.columns import empty_if_null, length_or_zero

SKILL_OUT = "struct<label: string, monthsOfExperience: bigint>"
EDUCATION_OUT = "struct<degreeName: string, schoolName: string, fieldOfStudy: string>"
EDUCATION_STRUCTURED_OUT = "struct<degree: string, field: string, school: string>"
EXPERIENCE_ALIGNED_OUT = "struct<jobDescription: string, jobTitle: string, company: string>"
EXPERIENCE_STRUCTURED_OUT = (
    "struct<title: string, company: string, description: string, "
    "startDate: bigint, endDate: bigint, isCurrent: boolean>"
)


def _text(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def summary(doc: Column) -> Column:
    return _text(doc["summary"])


def additional_info(doc: Column) -> Column:
    return _text(doc["additionalInfo"])


def skills(doc: Column) -> Column:
    """Skills as ``{label, monthsOfExperience}`` with ``''`` and ``0`` defaults."""
    listed = F.transform(
        doc["allAttrs"]["skills"],
        lambda s: F.struct(
            _text(s["label"]).alias("label"),
            F.coalesce(s["monthsOfExperience"], F.lit(0).cast("bigint")).alias("monthsOfExperience"),
        ),
    )
    return empty_if_null(listed, SKILL_OUT)


def educations(doc: Column) -> Column:
    """First-variant educations: ``degreeName`` from ``label``, school and field of study."""
    listed = F.transform(
        doc["allAttrs"]["educations"],
        lambda e: F.struct(
            _text(e["label"]).alias("degreeName"),
            _text(e["schoolName"]).alias("schoolName"),
            _text(e["fieldOfStudy"]).alias("fieldOfStudy"),
        ),
    )
    return empty_if_null(listed, EDUCATION_OUT)


def educations_structured(doc: Column) -> Column:
    """Second-variant educations: ``degree``, ``field`` and ``school``."""
    listed = F.transform(
        doc["allAttrs"]["educations"],
        lambda e: F.struct(
            _text(e["degree"]).alias("degree"),
            _text(e["field"]).alias("field"),
            _text(e["school"]).alias("school"),
        ),
    )
    return empty_if_null(listed, EDUCATION_STRUCTURED_OUT)


def _labels(entries: Column) -> Column:
    return empty_if_null(F.transform(entries, lambda x: _text(x["label"])), "string")


def occupation_names(doc: Column) -> Column:
    return _labels(doc["allAttrs"]["occupations"])


def certification_titles(doc: Column) -> Column:
    return _labels(doc["allAttrs"]["certifications"])


def experience_lengths(doc: Column) -> tuple[Column, Column, Column]:
    """Lengths of descriptions, titles and companies, a null array counting as 0."""
    return (
        length_or_zero(doc["allJobDescs"]),
        length_or_zero(doc["allNormalizedJobTitles"]),
        length_or_zero(doc["anycompany"]),
    )


def experiences_paired(doc: Column) -> Column:
    """True when descriptions and titles pair up by position (equal, non-zero lengths)."""
    d, t, _ = experience_lengths(doc)
    return (d == t) & (d > 0)


def alignment_branch(doc: Column) -> Column:
    """Which alignment rule applies to a document."""
    d, _, c = experience_lengths(doc)
    return (
        F.when(experiences_paired(doc) & (c == d), "paired_with_companies")
        .when(experiences_paired(doc), "paired_without_companies")
        .when(c > 0, "companies_only")
        .otherwise("empty")
    )


def experiences_aligned(doc: Column) -> Column:
    """Work experiences rebuilt from three arrays related only by position.

    When descriptions and titles have the same non-zero length they are paired
    by position, with the company of the same position only if the company list
    is as long, else ``''``.  Otherwise every company becomes an entry with
    empty description and title.  Null elements stay null.  (A plain
    ``arrays_zip`` would pad unequal arrays instead.)
    """
    descs, titles, companies = doc["allJobDescs"], doc["allNormalizedJobTitles"], doc["anycompany"]
    d, _, c = experience_lengths(doc)
    paired = F.transform(
        descs,
        lambda x, i: F.struct(
            x.alias("jobDescription"),
            F.get(titles, i).alias("jobTitle"),
            F.when(c == d, F.get(companies, i)).otherwise(F.lit("")).alias("company"),
        ),
    )
    companies_only = F.transform(
        companies,
        lambda x: F.struct(F.lit("").alias("jobDescription"), F.lit("").alias("jobTitle"), x.alias("company")),
    )
    return empty_if_null(
        F.when(experiences_paired(doc), paired).otherwise(companies_only), EXPERIENCE_ALIGNED_OUT
    )


def experiences_structured(doc: Column) -> Column:
    """Second-variant experiences: text defaults ``''``, dates kept, flag defaults ``false``."""
    listed = F.transform(
        doc["allAttrs"]["experiences"],
        lambda e: F.struct(
            _text(e["title"]).alias("title"),
            _text(e["company"]).alias("company"),
            _text(e["description"]).alias("description"),
            e["startDate"].alias("startDate"),
            e["endDate"].alias("endDate"),
            F.coalesce(e["isCurrent"], F.lit(False)).alias("isCurrent"),
        ),
    )
    return empty_if_null(listed, EXPERIENCE_STRUCTURED_OUT)


def resume_payload(doc: Column) -> Column:
    """The first variant's model input, fields in the order the model reads them."""
    return F.struct(
        doc["accountId"].alias("accountId"),
        experiences_aligned(doc).alias("experiences"),
        summary(doc).alias("summary"),
        additional_info(doc).alias("additionalInfo"),
        skills(doc).alias("skills"),
        educations(doc).alias("educations"),
        occupation_names(doc).alias("occupationNames"),
        certification_titles(doc).alias("certificationsTitles"),
    )


def resume_payload_structured(doc: Column) -> Column:
    """The second variant's model input, with structured experiences and educations."""
    return F.struct(
        doc["accountId"].alias("accountId"),
        experiences_structured(doc).alias("experiences"),
        summary(doc).alias("summary"),
        additional_info(doc).alias("additionalInfo"),
        skills(doc).alias("skills"),
        educations_structured(doc).alias("educations"),
        occupation_names(doc).alias("occupationNames"),
        certification_titles(doc).alias("certificationsTitles"),
    )
