"""The account document schema the jobs read under.

The source collection stores one résumé document per row: an outer account id
and external version, the nested ``esDocument`` body, and flat copies of the
state, country and modification time used by the second entry point.  Reading
under this fixed schema skips inference and makes absent fields typed nulls.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SKILL = "struct<label: string, monthsOfExperience: bigint>"
EDUCATION = (
    "struct<label: string, schoolName: string, fieldOfStudy: string, "
    "degree: string, field: string, school: string>"
)
LABELLED = "struct<label: string>"
EXPERIENCE = (
    "struct<title: string, company: string, description: string, "
    "startDate: bigint, endDate: bigint, isCurrent: boolean>"
)
ATTRIBUTES = (
    f"struct<skills: array<{SKILL}>, educations: array<{EDUCATION}>, "
    f"occupations: array<{LABELLED}>, certifications: array<{LABELLED}>, "
    f"experiences: array<{EXPERIENCE}>>"
)
DOCUMENT = (
    "struct<accountId: bigint, state: string, country: string, lastModified: bigint, "
    "jsLastAppliedDate: bigint, summary: string, additionalInfo: string, "
    "allJobDescs: array<string>, allNormalizedJobTitles: array<string>, "
    f"anycompany: array<string>, allAttrs: {ATTRIBUTES}, locale: string>"
)
ACCOUNTS_DDL = (
    f"_id string, accountId bigint, version bigint, esDocument {DOCUMENT}, "
    "state string, country string, lastModifiedDate timestamp"
)

# Body fields the search index must not store (they only feed the model payload).
UNINDEXED_FIELDS = ("allJobDescs", "allNormalizedJobTitles")


def accounts_schema() -> StructType:
    return StructType.fromDDL(ACCOUNTS_DDL)


def document_schema() -> StructType:
    return StructType.fromDDL(f"d {DOCUMENT}").fields[0].dataType
