"""Key expressions: canonical codes, status flags and the repeatable split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row trains when the first 8 hex digits of the MD5 of its key text are below
# this value: 0.7 * 2**32 written in lower-case hex, i.e. a 70/30 split.
TRAIN_HASH_BOUND = "b3333333"
DEFAULT_SPLIT_SEED = 42


def canonical_code(code: Column | str) -> Column:
    """A location code with surrounding white space removed and letters upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.regexp_replace(c, r"^\s+|\s+\z", ""))


def split_key(seed: int, *parts: Column | str) -> Column:
    """``seed|part|part...`` with every part written as text."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])


def is_training_row(seed: int, *parts: Column | str) -> Column:
    """Deterministic 70/30 assignment from a hash of the seed and the row's keys.

    Equal keys always land on the same side, and the result does not depend on
    how the rows are partitioned, unlike ``randomSplit``.
    """
    return F.substring(F.md5(split_key(seed, *parts)), 1, 8) < F.lit(TRAIN_HASH_BOUND)


def flag_list(flags: Column | str) -> Column:
    """Status flags of a comma-separated FLAG_CODES field, trimmed and upper-cased;
    a NULL field is the single flag ``none``."""
    f = F.col(flags) if isinstance(flags, str) else flags
    parts = F.transform(F.split(f, ","), lambda x: F.upper(F.trim(x)))
    return F.when(f.isNull(), F.array(F.lit("none"))).otherwise(parts)
