"""Multi-tier record linkage of lab samples to patients.

Running the tiers sequentially would shuffle the remaining samples once per tier and site. Instead, all of a sample's
keys are looked up in a single join and the best match is kept. The result does not depend on the order of sites.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import repair_date
from carelake.linkage.extract import deduplicate_samples
from carelake.linkage.tiers import Tier, build_standard_tiers
from carelake.operators.dedupe import keep_first
from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize
from carelake.sources.filesystem import Folder
from carelake.sources.tables import ClinicTables, write_tables

log = logging.getLogger(__name__)

LINKED = "linked_viral_loads"
UNMATCHED = "unmatched_samples"
RETRIES = "retries"

# Join key for candidate lookups: a tier's match key, scoped to either the sample's own facility or all sites.
_LOOKUP_COLUMNS = ("tier", "match_key", "anywhere", "asked_site")


def _build_lookup_scopes(tier: Tier, site_column: str) -> Column:
    """Build the array of lookup scopes for a tier: the row's own site, plus all sites if the tier allows it."""
    site_scope = F.struct(
        F.lit(False).alias("anywhere"), F.col(site_column).alias("asked_site")
    )
    global_scope = F.struct(
        F.lit(True).alias("anywhere"), F.lit("").alias("asked_site")
    )
    return F.array(site_scope, global_scope) if tier.any_site else F.array(site_scope)


def _build_lookup_keys(samples: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    def build_tier_key(tier_number: int, tier: Tier) -> Column:
        scopes = _build_lookup_scopes(tier, "facility_id")
        return F.struct(
            F.lit(tier_number).alias("tier"),
            tier.sample_key.alias("match_key"),
            scopes.alias("places"),
        )

    keys = samples.select(
        "line_no",
        F.inline(
            F.array(
                *(
                    build_tier_key(tier_number, tier)
                    for tier_number, tier in enumerate(tiers, 1)
                )
            )
        ),
    )
    return keys.select("line_no", "tier", "match_key", F.inline("places"))


def _answers(tiers: Sequence[Tier]) -> DataFrame:
    """Return one row per lookup key: the candidate with the lowest `site_id` and the number of matching sites."""
    candidates = union_by_name(
        tier.holders.select(
            "*",
            F.lit(tier_number).alias("tier"),
            F.inline(_build_lookup_scopes(tier, "site_id")),
        )
        for tier_number, tier in enumerate(tiers, 1)
    )
    return keep_first(candidates, _LOOKUP_COLUMNS, ["site_id"], sites=F.count("*"))


def match_samples(samples: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return the best match for each linked sample: its `line_no`, the 1-based `tier` and the candidate's columns.

    Matches are ranked by lowest tier, then by the sample's own facility, then by lowest `site_id`. `candidate_sites`
    is the number of sites at which the selected tier found a match.
    """
    matches = lookup_join(
        _build_lookup_keys(samples, tiers), _answers(tiers), _LOOKUP_COLUMNS, "inner"
    ).drop("match_key", "asked_site")
    widest_scope_site_count = F.min_by("sites", F.struct("tier", ~F.col("anywhere")))
    best_matches = keep_first(
        matches,
        ["line_no"],
        ["tier", "anywhere"],
        candidate_sites=widest_scope_site_count,
    )
    return best_matches.drop("anywhere", "sites")


def link_extract(
    extract: DataFrame, clinic: ClinicTables, current_year: int
) -> DataFrame:
    """Return the deduplicated samples with `sample_date`, plus `tier`, `site_id` and `person_id` where linked."""
    samples = materialize(deduplicate_samples(extract))
    tiers = build_standard_tiers(clinic, current_year)
    matches = match_samples(samples, tiers).select(
        "line_no", "tier", "site_id", "person_id"
    )
    return samples.join(matches, "line_no", "left").withColumn(
        "sample_date", repair_date("date_sampled", current_year)
    )


def to_viral_load_events(links: DataFrame) -> DataFrame:
    """Convert the linked samples from `link_extract` to care events, using the sample date as the event date."""
    return links.where(F.col("tier").isNotNull()).select(
        "site_id",
        "person_id",
        F.col("sample_date").alias("event_date"),
        F.col("date_of_dispatch").alias("dispatch_date"),
        "result",
        F.lit("TRUE").alias("sample_submitted"),
        F.lit("TRUE").alias("result_issued"),
        "line_no",
        "tier",
    )


def to_extract_schema(links: DataFrame) -> DataFrame:
    """Convert `link_extract` rows back to the extract schema so that a later run can retry them."""
    return links.drop("tier", "site_id", "person_id", "sample_date")


@dataclass(frozen=True)
class LinkageResult:
    """The result of `run_linkage`."""

    links: DataFrame
    """All samples, as returned by `link_extract`."""
    left_after_tier: dict[int, int]
    """The number of samples still unmatched after each tier."""


def run_linkage(
    extract: DataFrame, clinic: ClinicTables, current_year: int, output_path: str
) -> LinkageResult:
    """Link the extract and write the `LINKED` events (partitioned by tier) and `UNMATCHED` samples to `output_path`.

    Raises `FileExistsError` if the folder contains retries, whose links would be inconsistent with the new run.
    """
    if Folder(extract.sparkSession, output_path).contains(RETRIES):
        raise FileExistsError(f"{output_path} holds retries of an earlier run")
    links = materialize(link_extract(extract, clinic, current_year))
    tables = {
        LINKED: to_viral_load_events(links),
        UNMATCHED: to_extract_schema(links.where(F.col("tier").isNull())),
    }
    write_tables(tables, output_path, partition_by={LINKED: ["tier"]})
    tier_counts = links.groupBy("tier").count().collect()
    unmatched_counts = {
        last_tier: sum(
            count for tier, count in tier_counts if tier is None or tier > last_tier
        )
        for last_tier in (1, 2, 3)
    }
    log.info("Samples left after each tier: %s", unmatched_counts)
    return LinkageResult(links, unmatched_counts)
