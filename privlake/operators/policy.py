"""Masking policies: apply ``{column: kind}`` entries to a DataFrame in place."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlake.functions.masking import ENGLISH_KIND_ALIASES, MASK_KINDS

log = logging.getLogger("privlake.policy")


class PolicyError(ValueError):
    """A policy entry names a missing column or an unknown kind (strict mode)."""


def resolve_policy(columns: Iterable[str], entries: Iterable[tuple[str, str]],
                   strict: bool = False, english_aliases: bool = False,
                   policy_name: str = "policy"):
    """Split policy entries into applied ``{column: kind}`` and skipped ones.

    Names and kinds match exactly: case-sensitive and untrimmed.  Skipped
    entries are logged with their reason; with ``strict`` they raise.
    """
    cols = set(columns)
    kinds = dict(MASK_KINDS)
    if english_aliases:
        kinds.update({alias: MASK_KINDS[k] for alias, k in ENGLISH_KIND_ALIASES.items()})
    applied: dict[str, str] = {}
    skipped: list[tuple[str, str, str]] = []
    for column, kind in entries:
        if column not in cols:
            reason = "no such column"
        elif kind not in kinds:
            reason = "unknown kind"
        else:
            applied[column] = kind
            continue
        skipped.append((column, kind, reason))
        log.warning("policy %s: skipping entry (%r, %r): %s", policy_name, column, kind, reason)
        if strict:
            raise PolicyError(f"policy {policy_name}: ({column!r}, {kind!r}): {reason}")
    return applied, skipped


def mask_for(kind: str):
    """The column mask of a policy kind (stored names or English aliases)."""
    return MASK_KINDS[ENGLISH_KIND_ALIASES.get(kind, kind)]


def apply_mask_policy(df: DataFrame, policy: Mapping[str, str] | Iterable[tuple[str, str]],
                      strict: bool = False, english_aliases: bool = False,
                      policy_name: str = "policy") -> DataFrame:
    """Mask the listed columns in place, each as a string; one projection.

    Unknown columns and kinds are skipped (and logged), so they change nothing.
    """
    entries = policy.items() if isinstance(policy, Mapping) else policy
    applied, _ = resolve_policy(df.columns, entries, strict, english_aliases, policy_name)
    if not applied:
        return df
    return df.withColumns({c: mask_for(k)(F.col(f"`{c}`")) for c, k in applied.items()})


def policy_entries(policy_df: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Enabled entries of every policy, none for one that is all disabled, from a policy table (policy_name, column_name,
    kind, enabled).  A policy table is configuration: small and bounded, so it
    is read to the driver once to build the projection."""
    rows = (policy_df.select("policy_name", "column_name", "kind", "enabled").distinct()
            .orderBy("policy_name", "column_name", "kind").collect())
    out: dict[str, list[tuple[str, str]]] = {r.policy_name: [] for r in rows}
    for r in rows:
        if r.enabled:
            out[r.policy_name].append((r.column_name, r.kind))
    return out
