"""The cleaning steps: normalise, parse, validate, keep one survivor, project.

``clean`` chains them into the clean-zone table. Every step is a built-in
expression, so the whole chain compiles into one whole-stage-codegen span up
to the single shuffle on ``event_id`` that picks the survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.contract import CLEAN_COLUMNS, RULE_NAMES, V1, Contract
from eventlake.functions.jsontext import with_canonical_json
from eventlake.functions.timefmt import parse_event_time, utc_date
from eventlake.plans.workspace import checkpointed

# Up to this many hashes of repeated keys are sent to every task.
MAX_SENT_REPEATED = 500_000

# Columns that break ties between copies of one event, after event_ts.
SURVIVOR_ORDER = (
    "event_ts",
    "event_name",
    "event_time",
    "event_date",
    "user_id",
    "session_id",
    "platform",
    "schema_version",
    "properties_json",
)


def strip_spaces_lower(c) -> Column:
    """Remove ASCII spaces (not tabs) at both ends, then lower-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def normalize(df: DataFrame, cols=("event_name", "platform")) -> DataFrame:
    """Normalise enumerated text columns in place."""
    return df.withColumns({c: strip_spaces_lower(c) for c in cols})


def with_event_ts(df: DataFrame, contract: Contract = V1) -> DataFrame:
    """Add ``event_ts``: the parsed ``event_time``, NULL when off-format."""
    return df.withColumn("event_ts", parse_event_time("event_time", contract))


def with_event_date(df: DataFrame) -> DataFrame:
    """Set ``event_date`` to the UTC day of ``event_ts`` (replacing any folder day)."""
    return df.withColumn("event_date", utc_date("event_ts"))


def with_properties_json(df: DataFrame, source: str = "properties") -> DataFrame:
    """Add ``properties_json``: the canonical text of the payload object."""
    return with_canonical_json(df, source, "properties_json")


def standardize(df: DataFrame, contract: Contract = V1) -> DataFrame:
    """Normalise names and platforms and parse the event time, in one projection.

    The folder's ``event_date`` (if any) is kept; use :func:`with_event_date`
    to move rows to the day of their own timestamp.
    """
    return df.withColumns(
        {
            "event_name": strip_spaces_lower("event_name"),
            "platform": strip_spaces_lower("platform"),
            "event_ts": parse_event_time("event_time", contract),
        }
    )


def non_blank(c) -> Column:
    """NULL-safe: the text is present and not only spaces."""
    return F.coalesce(F.trim(F.col(c)) != F.lit(""), F.lit(False))


def present(c) -> Column:
    return F.col(c).isNotNull()


def one_of(c, values) -> Column:
    """NULL-safe membership test."""
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def rule_columns(
    contract: Contract = V1, event_name: str = "event_name", platform: str = "platform", event_ts: str = "event_ts"
) -> dict[str, Column]:
    """Each contract rule as a boolean column that is TRUE when the row passes.

    The name, platform and time arguments name the normalised name, the
    normalised platform and the parsed time (by default the columns that
    :func:`standardize` writes). Rules are NULL-safe, so a row is always
    either valid or rejected.
    """
    return {
        "event_id": non_blank("event_id"),
        "event_time": present(event_ts),
        "user_id": present("user_id"),
        "session_id": non_blank("session_id"),
        "schema_version": F.coalesce(F.col("schema_version") == F.lit(contract.version), F.lit(False)),
        "event_name": one_of(event_name, contract.event_names),
        "platform": one_of(platform, contract.platforms),
    }


def is_valid(contract: Contract = V1, **columns: str) -> Column:
    """Conjunction of all contract rules."""
    rules = rule_columns(contract, **columns)
    out = None
    for name in RULE_NAMES:
        out = rules[name] if out is None else (out & rules[name])
    return out


def failed_rules(contract: Contract = V1, **columns: str) -> Column:
    """Array of the names of failed rules, in the fixed rule order."""
    rules = rule_columns(contract, **columns)
    flags = [F.when(~rules[name], F.lit(name)) for name in RULE_NAMES]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate(df: DataFrame, contract: Contract = V1) -> DataFrame:
    """Keep the rows that pass every rule of the contract."""
    return df.where(is_valid(contract))


def survivor_order() -> list[Column]:
    """Sort order deciding which copy of an event wins: earliest, then smallest."""
    return [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER]


def keep_survivor(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep one row per ``key``: the first under :func:`survivor_order`.

    Planned as ``row_number() == 1``: Spark inserts a partial group limit
    before the shuffle, so every map task forwards at most one row per key
    and a heavily repeated id never piles up in one reducer.
    """
    w = Window.partitionBy(key).orderBy(*survivor_order())
    return df.withColumn("_survivor_rank", F.row_number().over(w)).where("_survivor_rank = 1").drop("_survivor_rank")


def split_repeated(df: DataFrame, key: str = "event_id") -> tuple[DataFrame | None, DataFrame]:
    """The rows whose ``key`` no other row of ``df`` has, and the rest; None and all rows when many keys repeat.

    Only the rest needs :func:`keep_survivor`. ``df`` is read three times, so it should be cheap
    to read. The keys are counted by their hashes: two that share one merely join the rest.
    """
    counts = df.select(F.xxhash64(key).alias("_key")).groupBy("_key").count()
    repeated = counts.where("count > 1").select("_key").transform(checkpointed)
    if repeated.count() > MAX_SENT_REPEATED:
        return None, df
    same, repeated = F.xxhash64(df[key]) == repeated["_key"], F.broadcast(repeated)
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def select_clean(df: DataFrame) -> DataFrame:
    """Project the ten clean-zone columns in table order."""
    return df.select(*CLEAN_COLUMNS)


def valid_clean_rows(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Valid rows of a raw envelope frame in clean-table shape, repeats included."""
    std = standardize(raw, contract)
    valid = validate(std, contract)
    out = with_properties_json(with_event_date(valid))
    return select_clean(out)


def clean(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Raw envelopes -> clean table: one row per valid ``event_id``."""
    return keep_survivor(valid_clean_rows(raw, contract))
