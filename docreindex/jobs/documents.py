"""Document-shaping jobs: indexed bodies, actions, envelopes and payload parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.columns import json_text
from docreindex.jobs import common
from docreindex.operators import documents


def _doc():
    return F.col("esDocument")


def drop_unindexed_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document body without the two fields the index must not store."""
    df = common.accounts(spark, table_dir)
    return documents.drop_unindexed_fields(df).select("_id", json_text(_doc()).alias("body"))


def flatten_document(spark: SparkSession, table_dir: str) -> DataFrame:
    """Body fields lifted beside the version, as the strict write path sends them."""
    flat = documents.flatten_document(common.accounts(spark, table_dir))
    return flat.withColumn("allAttrs", json_text(F.col("allAttrs")))


def index_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One external-versioned index action per document, keyed by the outer account id."""
    actions = documents.index_actions(common.accounts(spark, table_dir), common.INDEX_NAME)
    return actions.withColumn("_source", json_text(F.col("_source")))


def upsert_envelope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert records of outer account id, version and indexed body."""
    envelope = documents.upsert_envelope(common.accounts(spark, table_dir))
    return envelope.withColumn("doc", json_text(F.col("doc")))


def default_text_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summary and additional info with '' for missing values, as the payload sends them."""
    return common.accounts(spark, table_dir).select(
        "_id", payload.summary(_doc()).alias("summary"), payload.additional_info(_doc()).alias("additionalInfo"))


def _entries(spark: SparkSession, table_dir: str, listed) -> DataFrame:
    """One row per element of a normalised list, with its 0-based position."""
    return common.accounts(spark, table_dir).select("_id", F.posexplode(listed).alias("pos", "e"))


def normalize_skills(spark: SparkSession, table_dir: str) -> DataFrame:
    """Skills with label and months defaults, one row per entry."""
    return _entries(spark, table_dir, payload.skills(_doc())).select("_id", "pos", "e.label", "e.monthsOfExperience")


def normalize_educations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Educations in the first payload shape, one row per entry."""
    return _entries(spark, table_dir, payload.educations(_doc())).select(
        "_id", "pos", "e.degreeName", "e.schoolName", "e.fieldOfStudy")


def normalize_educations_structured(spark: SparkSession, table_dir: str) -> DataFrame:
    """Educations in the second payload shape, one row per entry."""
    return _entries(spark, table_dir, payload.educations_structured(_doc())).select(
        "_id", "pos", "e.degree", "e.field", "e.school")


def occupation_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occupation labels per document, a missing label kept as ''."""
    return _entries(spark, table_dir, payload.occupation_names(_doc())).select("_id", "pos", F.col("e").alias("name"))


def certification_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Certification labels per document, a missing label kept as ''."""
    return _entries(spark, table_dir, payload.certification_titles(_doc())).select(
        "_id", "pos", F.col("e").alias("title"))


def normalize_experiences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Structured experiences in the second payload shape, one row per entry."""
    return _entries(spark, table_dir, payload.experiences_structured(_doc())).select(
        "_id", "pos", "e.title", "e.company", "e.description", "e.startDate", "e.endDate", "e.isCurrent")


def align_experiences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Work experiences rebuilt from the three parallel arrays, one row per entry."""
    return _entries(spark, table_dir, payload.experiences_aligned(_doc())).select(
        "_id", "pos", "e.jobDescription", "e.jobTitle", "e.company")


def experience_mismatches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose description and title counts differ; alignment discards both lists."""
    d, t, _ = payload.experience_lengths(_doc())
    return (common.accounts(spark, table_dir).filter(_doc().isNotNull() & (d != t))
            .select("_id", F.col("esDocument.accountId").alias("accountId"),
                    d.alias("descriptions"), t.alias("titles")))


BRANCHES = ("paired_with_companies", "paired_without_companies", "companies_only", "empty")


def experience_alignment_branches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents per alignment rule; all four rules are always listed."""
    counts = (common.accounts(spark, table_dir).filter(_doc().isNotNull())
              .groupBy(payload.alignment_branch(_doc()).alias("branch"))
              .agg(F.count(F.lit(1)).alias("documents")))
    rules = spark.createDataFrame([(b,) for b in BRANCHES], "branch string")
    return rules.join(counts, "branch", "left").select(
        "branch", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))


def resume_payload(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first variant's model payload of every document, as JSON."""
    return (common.accounts(spark, table_dir).filter(_doc().isNotNull())
            .select("_id", json_text(payload.resume_payload(_doc())).alias("payload")))


def resume_payload_structured(spark: SparkSession, table_dir: str) -> DataFrame:
    """The second variant's model payload of every document, as JSON."""
    return (common.accounts(spark, table_dir).filter(_doc().isNotNull())
            .select("_id", json_text(payload.resume_payload_structured(_doc())).alias("payload")))


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

DEFAULT_TEXT_FIELDS_SQL = """SELECT _id, coalesce(esDocument.summary, '') AS summary,
       coalesce(esDocument.additionalInfo, '') AS additionalInfo FROM accounts"""


def _entries_sql(array: str, fields: str) -> str:
    return (f"SELECT {fields} FROM (SELECT _id, unnest(range(len({array}))) AS pos, unnest({array}) AS e "
            f"FROM accounts)")


NORMALIZE_SKILLS_SQL = _entries_sql(
    "esDocument.allAttrs.skills",
    "_id, pos, coalesce(e.label, '') AS label, coalesce(e.monthsOfExperience, 0) AS monthsOfExperience")
NORMALIZE_EDUCATIONS_SQL = _entries_sql(
    "esDocument.allAttrs.educations",
    "_id, pos, coalesce(e.label, '') AS degreeName, coalesce(e.schoolName, '') AS schoolName, "
    "coalesce(e.fieldOfStudy, '') AS fieldOfStudy")
NORMALIZE_EDUCATIONS_STRUCTURED_SQL = _entries_sql(
    "esDocument.allAttrs.educations",
    "_id, pos, coalesce(e.degree, '') AS degree, coalesce(e.field, '') AS field, coalesce(e.school, '') AS school")
OCCUPATION_NAMES_SQL = _entries_sql("esDocument.allAttrs.occupations", "_id, pos, coalesce(e.label, '') AS name")
CERTIFICATION_TITLES_SQL = _entries_sql("esDocument.allAttrs.certifications",
                                        "_id, pos, coalesce(e.label, '') AS title")
NORMALIZE_EXPERIENCES_SQL = _entries_sql(
    "esDocument.allAttrs.experiences",
    "_id, pos, coalesce(e.title, '') AS title, coalesce(e.company, '') AS company, "
    "coalesce(e.description, '') AS description, e.startDate AS startDate, e.endDate AS endDate, "
    "coalesce(e.isCurrent, false) AS isCurrent")

_LENGTHS = """SELECT _id, esDocument.accountId AS accountId, esDocument.allJobDescs AS descs,
       esDocument.allNormalizedJobTitles AS titles, esDocument.anycompany AS cos,
       coalesce(len(esDocument.allJobDescs), 0) AS nd, coalesce(len(esDocument.allNormalizedJobTitles), 0) AS nt,
       coalesce(len(esDocument.anycompany), 0) AS nc
FROM accounts WHERE esDocument IS NOT NULL"""
ALIGN_EXPERIENCES_SQL = f"""WITH d AS ({_LENGTHS})
SELECT _id, pos, descs[pos + 1] AS jobDescription, titles[pos + 1] AS jobTitle,
       CASE WHEN nc = nd THEN cos[pos + 1] ELSE '' END AS company
FROM (SELECT *, unnest(range(nd)) AS pos FROM d WHERE nd = nt AND nd > 0)
UNION ALL
SELECT _id, pos, '' AS jobDescription, '' AS jobTitle, cos[pos + 1] AS company
FROM (SELECT *, unnest(range(nc)) AS pos FROM d WHERE NOT (nd = nt AND nd > 0))"""
EXPERIENCE_MISMATCHES_SQL = f"""WITH d AS ({_LENGTHS})
SELECT _id, accountId, nd AS descriptions, nt AS titles FROM d WHERE nd <> nt"""
EXPERIENCE_ALIGNMENT_BRANCHES_SQL = f"""WITH d AS ({_LENGTHS}),
b AS (SELECT CASE WHEN nd = nt AND nd > 0 AND nc = nd THEN 'paired_with_companies'
                  WHEN nd = nt AND nd > 0 THEN 'paired_without_companies'
                  WHEN nc > 0 THEN 'companies_only' ELSE 'empty' END AS branch FROM d),
r AS (SELECT * FROM (VALUES ('paired_with_companies'), ('paired_without_companies'),
                            ('companies_only'), ('empty')) t(branch))
SELECT r.branch, count(b.branch) AS documents FROM r LEFT JOIN b ON r.branch = b.branch GROUP BY r.branch"""
