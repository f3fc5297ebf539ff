"""Label grouping: raw attack names to the classes a detector is trained on.

All matching is exact: case, spaces and trailing dots make different labels.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.schema import ATTACK_FAMILIES

NORMAL = "normal"
ATTACK = "attack"

# Class lists of the three label schemes.
TWO_CLASSES = ("normal", "attack")
THREE_CLASSES = ("normal", "dos", "probe")
FIVE_CLASSES = ("normal", "dos", "probe", "u2r", "r2l")

# The taxonomy becomes a literal lookup in the plan; a table with more names than this is refused.
MAX_TAXONOMY_ENTRIES = 100_000


def two_class(label: Column) -> Column:
    """'normal*' stays as it is, any other label becomes 'attack', null stays null."""
    return F.when(label.isNull(), F.lit(None).cast("string")) \
        .when(label.startswith(NORMAL), label) \
        .otherwise(F.lit(ATTACK))


def taxonomy_pairs(attack_types: DataFrame | None) -> list[tuple[str, str]]:
    """(attack name, family) pairs from an ``attack_types`` table, or the built-in taxonomy.

    The table is a fixed list of named attacks; its size is checked before it
    is brought to the driver.
    """
    if attack_types is None:
        return [(a, fam) for fam, names in ATTACK_FAMILIES.items() for a in names]
    rows = attack_types.select("attack", "family").limit(MAX_TAXONOMY_ENTRIES + 1).collect()
    if len(rows) > MAX_TAXONOMY_ENTRIES:
        raise ValueError(f"attack taxonomy holds more than {MAX_TAXONOMY_ENTRIES} names")
    return [(r["attack"], r["family"]) for r in rows if r["attack"] is not None]


def family_map(pairs: list[tuple[str, str]]) -> Column:
    """A literal map from attack name to family."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = []
    for a, fam in sorted(pairs):
        flat += [F.lit(a), F.lit(fam)]
    return F.create_map(*flat)


def family_of(label: Column, pairs: list[tuple[str, str]]) -> Column:
    """The attack family of a label, or null when it is not a listed attack name."""
    return F.try_element_at(family_map(pairs), label) if pairs else F.lit(None).cast("string")


def grouped_class(label: Column, pairs: list[tuple[str, str]], classes: tuple[str, ...],
                  fallback: str = NORMAL) -> Column:
    """Family of the label when it is one of ``classes``; ``fallback`` for all else (null too)."""
    fam = family_of(label, pairs)
    return F.when(fam.isin(*[c for c in classes if c != fallback]), fam).otherwise(F.lit(fallback))


def three_class(label: Column, pairs: list[tuple[str, str]]) -> Column:
    """'dos' or 'probe' for attacks of those families; everything else 'normal'."""
    return grouped_class(label, pairs, THREE_CLASSES)


def five_class(label: Column, pairs: list[tuple[str, str]]) -> Column:
    """The attack family for listed attacks; everything else 'normal'."""
    return grouped_class(label, pairs, FIVE_CLASSES)


def traffic_family(label: Column, pairs: list[tuple[str, str]]) -> Column:
    """Family for listed attacks, 'normal' for exactly 'normal', 'other' for all else."""
    fam = family_of(label, pairs)
    return F.when(fam.isNotNull(), fam).when(label == F.lit(NORMAL), F.lit(NORMAL)) \
        .otherwise(F.lit("other"))


def normalise_spelling(label: Column) -> Column:
    """Lower-case, trim white space, then strip trailing dots."""
    return F.regexp_replace(F.btrim(F.lower(label), F.lit(" \t\n\r\u000b\u000c")), r"\.+$", "")
