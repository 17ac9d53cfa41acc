"""Recover the source or location of visits whose ids are missing or unknown.

These visits are dropped by every join, and losing a first visit drops its source from the plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from standpipe.functions.text import normalize_text
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import add_match_flag, skew_join, skew_semi_join
from standpipe.sources.scratch import materialize


def find_visit_id_corrections(
    visits: DataFrame, sources: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each source/location id pair with an unknown id, its visit count and suggested ids.

    A known id is kept. An unknown id maps to the only registered id that matches it ignoring case
    and surrounding spaces or, failing that, the only id that valid visits pair with the other id.
    The suggestion is null if there is no match or the match is ambiguous.
    """
    id_pairs = count_by(visits, "n_visits", "source_id", "location_id")
    id_pairs = add_match_flag(id_pairs, sources, "source_id", "known_source_id")
    id_pairs = materialize(
        add_match_flag(id_pairs, locations, "location_id", "known_location_id")
    )
    is_valid = col("known_source_id") & col("known_location_id")
    # Materialize the invalid pairs so a small set is broadcast and the large tables are only scanned.
    valid_pairs = id_pairs.filter(is_valid)
    invalid_pairs = materialize(id_pairs.filter(~is_valid))

    def add_suggested_id(
        df: DataFrame, reference_df: DataFrame, key: str, other_key: str
    ) -> DataFrame:
        normalized_id = normalize_text(key).alias("spelling")
        unmatched = invalid_pairs.filter(~col(f"known_{key}")).select(
            other_key, normalized_id
        )
        spelling_matches = _find_unambiguous_matches(
            reference_df.select(normalized_id, key), unmatched, "respelled"
        )
        pair_matches = _find_unambiguous_matches(
            valid_pairs.select(other_key, key), unmatched, "paired"
        )
        df = skew_join(
            df.select("*", normalized_id), spelling_matches, "spelling", "left"
        )
        suggestion = coalesce(
            when(col(f"known_{key}"), col(key)), "respelled", "paired"
        )
        return (
            skew_join(df, pair_matches, other_key, "left")
            .withColumn(f"suggested_{key}", suggestion)
            .drop(f"known_{key}", "spelling", "respelled", "paired")
        )

    with_source = add_suggested_id(invalid_pairs, sources, "source_id", "location_id")
    return add_suggested_id(with_source, locations, "location_id", "source_id")


def _find_unambiguous_matches(
    candidates: DataFrame, lookup_keys: DataFrame, output_col: str
) -> DataFrame:
    """Return the `lookup_keys` that map to exactly one id, with that id as `output_col`.

    `candidates` must have two columns: the join key, then the id.
    """
    join_key, id_col = candidates.columns
    return (
        skew_semi_join(candidates, lookup_keys, join_key)
        .groupBy(join_key)
        .agg(when(F.min(id_col) == F.max(id_col), F.min(id_col)).alias(output_col))
        .dropna()
    )
