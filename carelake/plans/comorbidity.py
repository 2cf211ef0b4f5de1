"""How ill patients are by their ICD-9 codes, and which codes come together."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import prepare
from carelake.plans.common import raw


@dataclass(frozen=True)
class Condition:
    """A chronic condition: its points, the first digits of its codes (``a-b`` means each
    from a to b), and the graver condition beside which it does not count."""

    name: str
    points: int
    codes: str
    unless: str | None = None

    @property
    def pattern(self) -> str:
        """A regular expression for the codes."""
        starts = []
        for part in self.codes.split():
            low, _, high = part.partition("-")
            starts += [str(n).zfill(len(low)) for n in range(int(low), int(high) + 1)] if high else [low]
        return f"^({'|'.join(starts)})"


# Charlson's conditions with their points and ICD-9 codes.
CONDITIONS = (
    Condition("infarction", 1, "410 412"),
    Condition("heart_failure", 1, "428"),
    Condition("peripheral_vascular", 1, "4439 441 7854 V434"),
    Condition("cerebrovascular", 1, "430-438"),
    Condition("dementia", 1, "290"),
    Condition("lung", 1, "490-496 500-505 5064"),
    Condition("connective_tissue", 1, "7100 7101 7104 7140-7142 71481 725"),
    Condition("ulcer", 1, "531-534"),
    Condition("mild_liver", 1, "5712 5714-5716", unless="severe_liver"),
    Condition("plain_diabetes", 1, "2500-2503 2507", unless="complicated_diabetes"),
    Condition("complicated_diabetes", 2, "2504-2506"),
    Condition("paralysis", 2, "342 3441"),
    Condition("kidney", 2, "582 5830-5837 585 586 588"),
    Condition("cancer", 2, "140-172 174-195 200-208", unless="metastasis"),
    Condition("severe_liver", 3, "4560-4562 5722-5728"),
    Condition("metastasis", 6, "196-199"),
    Condition("hiv", 6, "042-044"),
)


def charlson_scores(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Number of chronic conditions and Charlson score per HADM_ID of ``stays``; 0 without any.

    The conditions of a stay are flags that are combined before the shuffle, so
    repeated codes neither count twice nor travel.
    """
    found = diagnoses.groupBy("HADM_ID").agg(
        *(F.bool_or(F.col("ICD9_CODE").rlike(c.pattern)).alias(c.name) for c in CONDITIONS))
    flags = [(F.col(c.name) & ~F.col(c.unless) if c.unless else F.col(c.name), c.points) for c in CONDITIONS]

    def total(numbers):
        return F.coalesce(reduce(lambda a, b: a + b, numbers), F.lit(0)).cast("int")

    return (stays.select("HADM_ID").filter("HADM_ID IS NOT NULL").distinct().join(found, "HADM_ID", "left")
            .select("HADM_ID", total([flag.cast("int") for flag, _ in flags]).alias("conditions"),
                    total([flag.cast("int") * points for flag, points in flags]).alias("charlson_score")))


def charlson_comorbidity(spark: SparkSession, folder: str) -> DataFrame:
    """Charlson comorbidity score of every hospital stay, to adjust studies for how ill patients were."""
    return charlson_scores(raw(spark, folder, "admissions"), raw(spark, folder, "diagnoses_icd"))


_POINTS_SQL = [(f"(coalesce({c.name}, false)" + (f" AND NOT {c.unless}" if c.unless else "") + ")::INTEGER", c.points)
               for c in CONDITIONS]
CHARLSON_COMORBIDITY_SQL = f"""
WITH f AS (
  SELECT HADM_ID, {', '.join(f"bool_or(regexp_matches(ICD9_CODE, '{c.pattern}')) AS {c.name}" for c in CONDITIONS)}
  FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL GROUP BY HADM_ID)
SELECT HADM_ID, coalesce({' + '.join(flag for flag, _ in _POINTS_SQL)}, 0) AS conditions,
       coalesce({' + '.join(f'{flag} * {points}' for flag, points in _POINTS_SQL)}, 0) AS charlson_score
FROM (SELECT DISTINCT HADM_ID FROM admissions WHERE HADM_ID IS NOT NULL) LEFT JOIN f USING (HADM_ID)
"""


def code_pairs(diagnoses: DataFrame) -> DataFrame:
    """Every two codes that a stay has together, with the stays of each and of both, and their lift.

    A stay gives one row per pair of its own codes, added up before the shuffle;
    stays only meet themselves, by HADM_ID.
    """
    codes = diagnoses.select("HADM_ID", "ICD9_CODE").distinct()
    stays = codes.agg(F.count_distinct("HADM_ID")).first()[0]
    each = codes.groupBy("ICD9_CODE").agg(F.count("*").alias("stays"))
    a, b = (codes.withColumnRenamed("ICD9_CODE", name) for name in ("code_a", "code_b"))
    both = (a.join(b, "HADM_ID").filter("code_a < code_b")
            .groupBy("code_a", "code_b").agg(F.count("*").alias("stays_both")))
    for side in ("a", "b"):
        both = both.join(each.toDF(f"code_{side}", f"stays_{side}"), f"code_{side}")
    expected = F.col("stays_a").cast("double") * F.col("stays_b")
    return both.select("code_a", "code_b", "stays_a", "stays_b", "stays_both",
                       (F.col("stays_both") * F.lit(float(stays)) / expected).alias("lift"))


def diagnosis_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Which ICD-9 codes occur together in hospital stays, and how much more often than by chance."""
    return code_pairs(prepare.clean_diagnoses(raw(spark, folder, "diagnoses_icd").select("HADM_ID", "ICD9_CODE"),
                                              whole_row=True))


DIAGNOSIS_COOCCURRENCE_SQL = """
WITH c AS (SELECT DISTINCT HADM_ID, ICD9_CODE AS code FROM diagnoses_icd WHERE HADM_ID IS NOT NULL AND ICD9_CODE IS NOT NULL),
n AS (SELECT code, count(*) AS stays FROM c GROUP BY code),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS stays_both
      FROM c a JOIN c b ON a.HADM_ID = b.HADM_ID AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, x.stays AS stays_a, y.stays AS stays_b, stays_both,
       stays_both * (SELECT count(DISTINCT HADM_ID) FROM c)::DOUBLE / (x.stays * y.stays) AS lift
FROM p JOIN n x ON x.code = code_a JOIN n y ON y.code = code_b
"""
