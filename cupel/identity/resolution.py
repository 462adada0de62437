"""Entity resolution: one master record per person, from all records of the CRM and the ERP.

1. Records are grouped into profiles. An ERP profile with a customer's current key is linked to that customer.
2. CRM profiles with similar names and the same birth date or key become candidate pairs.
   A shared key alone is not enough, as the CRM also reuses keys for different people.
3. Each unmatched ERP profile is paired with the customers who previously had its key, whose id is
   embedded in its key, or whose key differs by one typo.
4. A match model is fitted for each pair type and decides which pairs are the same person.
5. Matches are clustered into connected components, and each cluster is merged into one master record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import UNKNOWN
from cupel.identity import profiles
from cupel.identity.links import MAX_NAME_EDITS, find_similar_name_pairs
from cupel.identity.matching import (
    DIFFERENT,
    add_comparison_levels,
    count_patterns,
    fit_match_model,
)
from cupel.identity.profiles import CRM_FIELDS, ERP_FIELDS, is_crm
from cupel.operators.graph import connected_components
from cupel.operators.joins import inner_join_lookups, join_lookups
from cupel.operators.relational import find_duplicate_keys, union_all
from cupel.operators.sieve import split_by_bloom_filter
from cupel.operators.similarity import deletion_variants
from cupel.operators.skew import skew_join
from cupel.schemas import Layer
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize, materialize_with_count

# Number of comparison levels per field, for each pair type.
_CRM_LEVELS = {
    "first_name": 3,
    "last_name": 3,
    "identity": 3,
    "gender": 2,
    "country": 2,
}
_ERP_LEVELS = {"key": 3, "vacancy": 2, "birthdate": 2, "gender": 2, "country": 2}
_NEAR, _EQUAL = 1, 2
_COMPARISON_FIELDS = (
    "key",
    "first_name",
    "last_name",
    "birthdate",
    "gender",
    "country",
    "vacancy",
)
_ERP_COMPARISON_FIELDS = ("birthdate", "gender", "country")


@dataclass(frozen=True)
class ResolutionResult:
    """The master records, a crosswalk from each source record to its ``master_id``, and the scored profile pairs."""

    masters: DataFrame
    crosswalk: DataFrame
    pairs: DataFrame


def resolve_customers(
    bronze: Layer, today: date, threshold: float = 0.9
) -> ResolutionResult:
    """Merge the profiles whose match probability is at least ``threshold``.

    Every raw record maps to exactly one master, even if it is superseded or has no id or key.
    """
    records = profiles.build_source_records(bronze, today)
    erp_profiles = materialize(profiles.build_erp_profiles(records))
    crm_profiles, crm_count = materialize_with_count(
        profiles.build_crm_profiles(records, erp_profiles)
    )
    by_erp_profile = crm_profiles.filter("erp_profile IS NOT NULL").groupBy(
        "erp_profile"
    )
    key_matches = materialize(
        by_erp_profile.agg(
            F.min("profile").alias("holder"), F.count("*").alias("claimants")
        )
    )
    is_key_match = F.col("profile") == F.col("erp_profile")
    unmatched_erp, unmatched_count = materialize_with_count(
        erp_profiles.filter("key IS NOT NULL").join(
            key_matches, is_key_match, "left_anti"
        )
    )
    # An unmatched ERP profile is more likely to belong to a customer with no one-to-one ERP match.
    crm_with_holder = crm_profiles.join(
        key_matches.filter("claimants = 1").select("holder"),
        F.expr("profile = holder"),
        "left",
    )
    crm_features, erp_features = _add_value_frequencies(
        crm_with_holder.withColumn("vacancy", F.isnull("holder")),
        unmatched_erp,
        crm_count,
    )
    crm_keys = materialize(
        records.filter(is_crm()).select("profile", "key").dropna().distinct()
    )
    customer_ids = records.filter("record_id = profile").select(
        "profile", "customer_id"
    )

    def score_crm_pairs() -> DataFrame:
        lookups = [
            (
                _select_pair_side(crm_features, side, _COMPARISON_FIELDS),
                f"profile_{side}",
            )
            for side in "ab"
        ]
        pairs = add_comparison_levels(
            inner_join_lookups(
                materialize(_find_name_candidate_pairs(crm_profiles, crm_keys)), lookups
            ),
            _build_crm_comparisons(),
        )
        scored = _add_match_odds(pairs, _CRM_LEVELS, crm_count * (crm_count - 1) / 2)
        return scored.selectExpr(
            "profile_a", "profile_b", "odds / (1 + odds) AS match_probability"
        )

    def score_erp_pairs() -> DataFrame:
        candidates, u_probabilities = _find_key_candidate_pairs(
            unmatched_erp, crm_keys, customer_ids, crm_count
        )
        # An unmatched ERP profile has many candidates, so join the customers before adding the ERP fields.
        pairs = inner_join_lookups(
            candidates,
            [
                (
                    _select_pair_side(
                        crm_features, "b", ["vacancy", *_ERP_COMPARISON_FIELDS]
                    ),
                    "profile_b",
                )
            ],
        )
        erp_side = materialize(
            inner_join_lookups(
                u_probabilities,
                [
                    (
                        _select_pair_side(erp_features, "a", _ERP_COMPARISON_FIELDS),
                        "profile_a",
                    )
                ],
            )
        )
        pairs = skew_join(
            pairs,
            erp_side,
            ["profile_a", "key_level"],
            left_keys=candidates,
            right_may_be_hot=False,
        )
        return _select_best_matches(
            _add_match_odds(
                add_comparison_levels(pairs, _build_erp_comparisons()),
                _ERP_LEVELS,
                unmatched_count * crm_count,
            )
        )

    pairs = union_all(
        run_concurrently(records.sparkSession, score_crm_pairs, score_erp_pairs)
    )
    key_matches = (
        crm_profiles.filter("erp_profile IS NOT NULL")
        .groupBy("erp_profile")
        .agg(F.min("profile").alias("holder"))
    )
    components = connected_components(
        pairs.filter(F.col("match_probability") >= threshold).select(
            "profile_a", "profile_b"
        )
    )
    profile_links = (
        records.select("profile").distinct().join(key_matches, is_key_match, "left")
    )
    node = F.coalesce("holder", "profile")
    master_ids = materialize(
        profile_links.join(components, node == F.col("node"), "left").select(
            "profile", F.coalesce("component", node).alias("master_id")
        )
    )
    crosswalk = inner_join_lookups(records, [(master_ids, "profile")])
    return ResolutionResult(
        _build_master_records(
            crosswalk,
            inner_join_lookups(
                union_all([crm_profiles, erp_profiles]), [(master_ids, "profile")]
            ),
        ),
        crosswalk,
        pairs,
    )


def _add_value_frequencies(
    crm_profiles: DataFrame, unmatched_erp: DataFrame, crm_count: int
) -> list[DataFrame]:
    """Return the CRM and unmatched ERP profiles with normalized comparison fields and each value's relative frequency.

    Only duplicated values are looked up. For most fields the lookup is small enough to avoid shuffling the profiles.
    """
    combined = union_all([crm_profiles, unmatched_erp]).withColumn(
        "gender", F.coalesce("gender", "erp_gender")
    )
    lowercase_cols = (
        F.lower(F.col(name).cast("string")).alias(name) for name in _COMPARISON_FIELDS
    )
    normalized = materialize(combined.select("profile", *lowercase_cols))

    def build_count_lookup(name: str) -> tuple[DataFrame, str]:
        return (
            materialize(
                find_duplicate_keys(normalized, [name], skip_null=True).toDF(
                    name, f"{name}_count"
                )
            ),
            name,
        )

    def relative_frequency(name: str) -> Column:
        return F.least(
            F.coalesce(f"{name}_count", F.lit(1)) / (crm_count + 1), F.lit(0.99)
        ).alias(f"{name}_share")

    def select_with_frequencies(condition: Column) -> DataFrame:
        return materialize(
            join_lookups(normalized.filter(condition), lookups).select(
                *normalized.columns, *map(relative_frequency, _COMPARISON_FIELDS)
            )
        )

    lookups = run_concurrently(
        normalized.sparkSession,
        *(partial(build_count_lookup, name) for name in _COMPARISON_FIELDS),
    )
    is_unmatched_erp = F.isnull("vacancy")
    return run_concurrently(
        normalized.sparkSession,
        partial(select_with_frequencies, ~is_unmatched_erp),
        partial(select_with_frequencies, is_unmatched_erp),
    )


def _select_pair_side(
    features: DataFrame, side: str, fields: Sequence[str]
) -> DataFrame:
    """Select the profile id, the given fields and their frequencies, suffixed for pair side ``a`` or ``b``."""
    names = ["profile", *fields, *(f"{field}_share" for field in fields)]
    return features.select(*(F.col(name).alias(f"{name}_{side}") for name in names))


def _find_name_candidate_pairs(
    crm_profiles: DataFrame, crm_keys: DataFrame
) -> DataFrame:
    """Find profiles with similar names, blocking on birth date or any key.

    Exact duplicates within a block are paired only with the one that has the lowest profile id.
    """
    blocking_keys = union_all(
        [
            crm_keys.toDF("profile", "trait"),
            crm_profiles.selectExpr("profile", "string(birthdate) AS trait"),
        ]
    )
    dedup_cols = ["trait", "first_name", "last_name", "gender", "country"]
    normalized = crm_profiles.select(
        "profile", *(F.lower(name).alias(name) for name in dedup_cols[1:])
    )
    blocked_profiles = materialize(
        inner_join_lookups(blocking_keys, [(normalized, "profile")]).dropna(
            subset=dedup_cols[:3]
        )
    )
    representatives = materialize(
        blocked_profiles.groupBy(*dedup_cols).agg(
            F.min("profile").alias("customer_id"), F.count("*").alias("bearers")
        )
    )
    dedup_key = F.to_json(F.struct(*dedup_cols)).alias("likeness")
    duplicate_groups = materialize(
        representatives.filter("bearers > 1").select(dedup_key, "customer_id")
    )
    duplicate_pairs = inner_join_lookups(
        blocked_profiles.select(dedup_key, "profile"), [(duplicate_groups, "likeness")]
    ).select("customer_id", "profile")
    pairs = (
        find_similar_name_pairs(representatives)
        .drop("name_distance")
        .union(duplicate_pairs)
        .toDF("profile_a", "profile_b")
    )
    return pairs.filter("profile_a < profile_b").distinct()


def _find_key_candidate_pairs(
    unmatched_erp: DataFrame,
    crm_keys: DataFrame,
    customer_ids: DataFrame,
    crm_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Pair ERP profiles (a) with customers (b) whose past or current key matches exactly or after deleting a character.

    If most keys are a prefix followed by the customer id, a match on that id also counts as exact.
    Keys are assigned in dense ranges, so an unrelated key is a near match for just as many customers.
    It is an exact match only at the key reuse rate observed in the CRM.

    Returns the pairs with their ``key_level``, and the probability of a coincidental match
    (``key_chance``, the u-probability) for each ERP profile and level.
    """

    def explode_key_variants(df: DataFrame, side: str) -> DataFrame:
        variant = F.explode(deletion_variants(F.col("key"), 1))
        return df.select("profile", "key", variant).toDF(
            f"profile_{side}", f"key_{side}", "variant"
        )

    key_counts = crm_keys.groupBy("key").count()
    reuse_rate = key_counts.agg(
        (F.count_if(F.col("count") > 1) + 1) / (F.count("*") + 1)
    ).first()[0]
    erp_variants = materialize(explode_key_variants(unmatched_erp, "a"))
    crm_variants, _ = split_by_bloom_filter(
        explode_key_variants(crm_keys, "b"), erp_variants, "variant"
    )
    variant_matches = skew_join(
        crm_variants, erp_variants, "variant", right_may_be_hot=False
    )
    candidate_dfs = [
        variant_matches.withColumn(
            "level", F.when(F.col("key_a") == F.col("key_b"), _EQUAL).otherwise(_NEAR)
        )
    ]
    key_embeds_id = F.regexp_extract("key", r"\A[A-Z]*([0-9]+)\z", 1).try_cast(
        "bigint"
    ) == F.col("customer_id")
    if (
        crm_keys.join(customer_ids, "profile")
        .agg(2 * F.count_if(key_embeds_id) > F.count("*"))
        .first()[0]
    ):
        id_matches = unmatched_erp.selectExpr("profile AS profile_a", "key").join(
            customer_ids.toDF("profile_b", "customer_id"), key_embeds_id
        )
        candidate_dfs.append(id_matches.withColumn("level", F.lit(_EQUAL)))
    pairs = materialize(
        union_all(candidate_dfs)
        .groupBy("profile_a", "profile_b")
        .agg(F.max("level").alias("key_level"))
    )
    u_probability = (
        F.count("*")
        / max(crm_count, 1)
        * F.when(F.col("key_level") == _EQUAL, reuse_rate).otherwise(1)
    )
    return pairs, materialize(
        pairs.groupBy("profile_a", "key_level").agg(u_probability.alias("key_chance"))
    )


def _compare_field(field: str, tolerant: bool = False) -> tuple[Column, Column]:
    """Return a field's comparison level between sides ``a`` and ``b``, and that level's probability for a non-match."""
    a, b = F.col(f"{field}_a"), F.col(f"{field}_b")
    level = F.when(a == b, _EQUAL if tolerant else _NEAR)
    if tolerant:
        level = level.when(F.levenshtein(a, b) <= MAX_NAME_EDITS, _NEAR)
    level = level.when(a != b, DIFFERENT)
    frequency = F.greatest(f"{field}_share_a", f"{field}_share_b")
    return level, F.when(level == DIFFERENT, 1 - frequency).otherwise(frequency)


def _build_crm_comparisons() -> dict[str, tuple[Column, Column]]:
    # Two customers with the same key get their birth date and country from the same ERP records, so
    # agreement on those fields is not independent evidence.
    key_level, key_u_prob = _compare_field("key")
    birthdate_level, birthdate_u_prob = _compare_field("birthdate")
    country_level, country_u_prob = _compare_field("country")
    same_key = key_level > DIFFERENT
    return {
        "first_name": _compare_field("first_name", tolerant=True),
        "last_name": _compare_field("last_name", tolerant=True),
        "identity": (
            F.when(same_key, _EQUAL).otherwise(birthdate_level),
            F.when(same_key, key_u_prob).otherwise(birthdate_u_prob),
        ),
        "gender": _compare_field("gender"),
        "country": (F.when(same_key, None).otherwise(country_level), country_u_prob),
    }


def _build_erp_comparisons() -> dict[str, tuple[Column, Column]]:
    return {
        "key": (F.col("key_level"), F.col("key_chance")),
        "vacancy": (
            F.col("vacancy_b").cast("boolean").cast("int"),
            F.col("vacancy_share_b"),
        ),
        **{
            field: _compare_field(field) for field in ("birthdate", "gender", "country")
        },
    }


def _add_match_odds(
    pairs: DataFrame, levels: Mapping[str, int], total_pairs: float
) -> DataFrame:
    pairs = materialize(pairs.select("profile_a", "profile_b", *levels, "rarity"))
    return pairs.withColumn(
        "odds",
        fit_match_model(levels, count_patterns(pairs, levels), total_pairs).odds(),
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Select the best match for each ERP profile, normalizing its probability over all candidates.

    An ERP profile belongs to at most one customer, so it must never link two customers.
    """
    return pairs.groupBy("profile_a").agg(
        F.max_by("profile_b", F.struct("odds", "profile_b")).alias("profile_b"),
        (F.max("odds") / (1 + F.sum("odds"))).alias("match_probability"),
    )


def _build_master_records(
    crosswalk: DataFrame, member_profiles: DataFrame
) -> DataFrame:
    """Build one record per master, taking each field from its latest profile with a non-null value."""
    counts = crosswalk.groupBy("master_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count_if(
            F.isnotnull("customer_id") & (F.col("record_id") == F.col("profile"))
        ).alias("crm_ids"),
        F.count_if(is_crm()).alias("crm_records"),
        F.count_if(~is_crm()).alias("erp_records"),
    )
    fields = member_profiles.groupBy("master_id").agg(
        *(profiles.latest_non_null(name, "profile") for name in CRM_FIELDS + ERP_FIELDS)
    )
    return counts.join(fields, "master_id", "left").select(
        "master_id",
        "customer_id",
        F.col("key").alias("customer_number"),
        "first_name",
        "last_name",
        F.coalesce("gender", "erp_gender", F.lit(UNKNOWN)).alias("gender"),
        F.coalesce("marital_status", F.lit(UNKNOWN)).alias("marital_status"),
        "birthdate",
        "country",
        "crm_ids",
        "crm_records",
        "erp_records",
    )
