"""The masked history of every person: each state and when it applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privlake.operators import policy as pol
from privlake.operators import quality
from privlake.plans.lake import DEFAULT_PEOPLE_POLICY
from privlake.plans.people import DUCK_MASKS
from privlake.session import new_work_dir, read_table

STATE = ("full_name", "email", "cpf", "cnpj", "phone", "amount", "source_system")


def periods(versions: DataFrame, state=STATE) -> DataFrame:
    """One row for each period in which a person's ``state`` columns stayed equal.

    Versions follow one another by ``updated_at``; of several at the same moment
    the one with the greatest ``change_seq`` counts.  ``valid_to`` is the start
    of the next period, NULL for the last one; ``n_versions`` is how many
    versions the period covers."""
    counted = quality.latest_per_key(versions, ["person_id", "updated_at"], ["change_seq"])
    person = Window.partitionBy("person_id")
    by_time = person.orderBy("updated_at")
    now = F.struct(*state)
    numbered = counted.withColumns({"number": F.row_number().over(by_time), "total": F.count("updated_at").over(person),
                                    "before": F.lag(now).over(by_time)})
    starts = numbered.where((F.col("number") == 1) | ~now.eqNullSafe(F.col("before")))
    following = F.coalesce(F.lead("number").over(by_time), F.col("total") + 1)
    return starts.select("person_id", *state, F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(by_time).alias("valid_to"),
                         (following - F.col("number")).alias("n_versions"))


def write_people_history(spark: SparkSession, feed: DataFrame, policy_table: DataFrame, out_path: str,
                         policy_name: str = DEFAULT_PEOPLE_POLICY) -> DataFrame:
    """Mask the person feed, build its periods and write them to the processed
    zone, replacing earlier output.  States are compared as masked, so a change
    that masking hides starts no period."""
    entries = pol.policy_entries(policy_table.where(F.col("policy_name") == policy_name))
    masked = pol.apply_mask_policy(feed, entries.get(policy_name, []), policy_name=policy_name)
    periods(masked).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def people_history(spark: SparkSession, root: str) -> DataFrame:
    """Every person's masked states with the periods in which they applied."""
    return write_people_history(spark, read_table(spark, root, "people_raw"), read_table(spark, root, "mask_policy"),
                                f"{new_work_dir(spark, 'lake')}/processed/people_history")


_KINDS = {"full_name": "nome", "email": "email", "cpf": "cpf", "cnpj": "cnpj", "phone": "telefone",
          "amount": "financeiro"}
_STATE_LIST = ", ".join(STATE)

PEOPLE_HISTORY_SQL = f"""
WITH v AS (SELECT person_id, updated_at, source_system, {', '.join(f'{DUCK_MASKS[k](c)} AS {c}' for c, k in _KINDS.items())}
           FROM people_raw QUALIFY row_number() OVER (PARTITION BY person_id, updated_at ORDER BY change_seq DESC) = 1),
m AS (SELECT *, lag(updated_at) OVER w IS NULL OR row({_STATE_LIST}) IS DISTINCT FROM
             row({', '.join(f'lag({c}) OVER w' for c in STATE)}) AS starts
      FROM v WINDOW w AS (PARTITION BY person_id ORDER BY updated_at)),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY person_id ORDER BY updated_at) AS period FROM m),
g AS (SELECT person_id, {_STATE_LIST}, min(updated_at) AS valid_from, count(*)::BIGINT AS n_versions
      FROM p GROUP BY person_id, period, {_STATE_LIST})
SELECT person_id, {_STATE_LIST}, valid_from,
       lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to, n_versions
FROM g
"""
