"""Name folding and spelling variants for record matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Latin letters without a canonical decomposition, folded by hand.
SINGLE_LETTER_FOLDS = {"Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l",
                       "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t", "Ð": "D", "ð": "d"}
#: Latin letters that fold to two letters.
MULTI_LETTER_FOLDS = {"ß": "SS", "ẞ": "SS", "Æ": "AE", "æ": "AE", "Œ": "OE", "œ": "OE", "Þ": "TH", "þ": "TH"}
#: Surname parts never used alone as a variant.
SURNAME_PARTICLES = ["LA", "MC", "DE", "ST", "ST.", "DEL", "JR", "JR.", "A", "O"]


def _fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: every Latin-1, Latin
    Extended-A/B and Extended Additional letter whose canonical decomposition
    starts with an ASCII letter maps to that letter; the hand-made folds are
    added. Combining marks have no target, so they are removed."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        if ch in MULTI_LETTER_FOLDS:
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if ch in SINGLE_LETTER_FOLDS:
            base = SINGLE_LETTER_FOLDS[ch]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    marks = map(chr, range(0x0300, 0x0370))
    return "".join([*src, *marks]), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def fold_accents(col: Column) -> Column:
    """Fold accented Latin letters to their base letters (Latin scripts only)."""
    out = F.translate(col, _FOLD_SRC, _FOLD_DST)
    for ch, rep in MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def normalize_name(col: Column) -> Column:
    """Trim white space (tabs too), fold accents, upper-case; empty becomes NULL."""
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    t = F.upper(fold_accents(t))
    return F.when(t == "", F.lit(None)).otherwise(t)


def compact(col: Column) -> Column:
    """Keep only A-Z and 0-9; empty becomes NULL."""
    t = F.regexp_replace(col, "[^A-Z0-9]", "")
    return F.when(t == "", F.lit(None)).otherwise(t)


def normalize_names(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                    key_suffix: str = "_key") -> DataFrame:
    """Name normalisation as an operator: normalise name columns in place, adding compact keys."""
    out = df.withColumns({c: normalize_name(F.col(c)) for c in cols})
    return out.withColumns({k + key_suffix: compact(F.col(k)) for k in keys})


def _alnum(col: Column) -> Column:
    return F.regexp_replace(col, "[^A-Z0-9]", "")


def split_variants(col: Column, delimiter: str, max_parts: int,
                   exclude: Sequence[str] = ()) -> Column:
    """The parts of a split (the last part keeps the remainder), minus excluded parts.

    Returns an array of raw parts; callers clean and filter them.
    """
    parts = F.split(col, delimiter, max_parts)
    if exclude:
        ex = F.array(*[F.lit(e) for e in exclude])
        parts = F.filter(parts, lambda p: ~F.array_contains(ex, p))
    return parts


def surname_variants(last: Column) -> Column:
    """Whole surname; hyphen split (2 parts); space split (5 parts, particles
    excluded); all with non-alphanumerics removed and empties dropped."""
    pieces = F.concat(F.array(last), split_variants(last, "-", 2),
                      split_variants(last, " ", 5, SURNAME_PARTICLES))
    cleaned = F.transform(pieces, _alnum)
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) > 0))


def given_name_variants(first: Column, min_length: int = 3) -> Column:
    """Whole given name and parts of hyphen (2), apostrophe (2) and space (3)
    splits, non-alphanumerics removed, keeping variants of 3+ characters."""
    pieces = F.concat(F.array(first), split_variants(first, "-", 2),
                      split_variants(first, "'", 2), split_variants(first, " ", 3))
    cleaned = F.transform(pieces, _alnum)
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) >= min_length))


def name_variants(df: DataFrame, first: str, last: str, first_out: str = "first_variant",
                  last_out: str = "last_variant", normalized: bool = False) -> DataFrame:
    """One row per input row and distinct (surname, given name) variant pair.

    Rows with a NULL name, or a name without variants, give no rows. The
    expansion is per row (two explodes of short arrays), so it stays in the
    scan's stage with no shuffle.
    """
    f = F.col(first) if normalized else normalize_name(F.col(first))
    l_ = F.col(last) if normalized else normalize_name(F.col(last))
    out = df.withColumn("_lv", surname_variants(l_)).withColumn("_fv", given_name_variants(f))
    out = out.filter(l_.isNotNull() & f.isNotNull())
    out = out.withColumn(last_out, F.explode("_lv")).withColumn(first_out, F.explode("_fv"))
    return out.drop("_lv", "_fv")
