"""Entity resolution for players the site lists under multiple keys, typically after a transfer.

A key continues an earlier one if the names are similar, the bios match and the careers do not
overlap. Name matching ignores accents and case, and allows a shortened or missing first name and
an edit distance of one in the surname. Bios match if they share the school, or both hometown and
height, and have no conflicting fields. If several keys match, the one whose career ended last is
chosen. Keys without seasons sort before all others, in key order.

To avoid a pairwise join of players, each player emits candidate rows (`is_offer`) and probe rows.
Their blocking keys (`signature`) are equal exactly when names and bios match. Sorting each block
by season then makes the best match for a probe the closest preceding candidate.

Names, signatures and identities use sort-merge joins. Spark would otherwise estimate their size
from the compressed files, before any explode, and broadcast data that is 100x larger in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    size,
    split,
    stack,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from courtbook.functions.text import blank_to_null, comparable_name, without_accents
from courtbook.league import PLAYER_KEY
from courtbook.operators.graph import connected_components, node_id
from courtbook.operators.joins import join_summary
from courtbook.operators.ordered import OrderedGroups
from courtbook.sources.workspace import materialize

_LOCATION_FIELDS = ("hometown", "high_school")
_HEIGHT_TOLERANCE = 1

# Every combination of fields that is sufficient for a match.
_MATCH_FIELD_SETS = (
    ("high_school",),
    ("high_school", "hometown"),
    ("high_school", "height_inches"),
    ("hometown", "height_inches"),
    ("high_school", "hometown", "height_inches"),
)

# Keys look like "surname-firstname-123" and are the fallback when the name is missing.
_KEY_NAME_PATTERN = r"^(.+)-([^-]+)-[0-9]+$"


def _normalized_bio_fields() -> dict[str, Column]:
    """Return the normalized bio fields common to profiles and rosters, null where unknown."""
    locations = {
        field: blank_to_null(comparable_name(col(field))) for field in _LOCATION_FIELDS
    }
    return {
        **locations,
        "height_inches": when(col("height_inches") > 0, col("height_inches")),
    }


def _build_player_identities(dim_player: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each player's parsed `name`, season range and bio, filling nulls from rosters."""
    bio_fields = _normalized_bio_fields()
    careers = rosters.groupBy(*PLAYER_KEY).agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *[F.max(value).alias(f"listed_{field}") for field, value in bio_fields.items()],
    )
    key = col("person_key")
    profile_name = blank_to_null(comparable_name(col("full_name")))
    name_from_key = when(
        key.rlike(_KEY_NAME_PATTERN), regexp_replace(key, _KEY_NAME_PATTERN, "$2 $1")
    )
    clean_name = regexp_replace(
        without_accents(coalesce(profile_name, name_from_key)), r"[^\p{L}\d ]", ""
    )
    name_parts = split(trim(clean_name), " +", 2)
    first_name = when(size(name_parts) > 1, name_parts[0]).otherwise("").alias("first")
    identities = dim_player.join(careers, PLAYER_KEY, "full").select(
        *PLAYER_KEY,
        "full_name",
        struct("gender", first_name, element_at(name_parts, -1).alias("surname")).alias(
            "name"
        ),
        "first_season",
        "last_season",
        *[
            coalesce(value, f"listed_{field}").alias(field)
            for field, value in bio_fields.items()
        ],
    )
    return materialize(identities, "identities").filter(col("name.surname") != "")


def _find_similar_names(identities: DataFrame) -> DataFrame:
    """Return similar (`name`, `other`) pairs, including self-pairs for names that players share."""
    names = identities.groupBy("name").agg((count("*") > 1).alias("is_shared"))
    first_name = col("name.first")
    surname = col("name.surname")
    prefixes = transform(
        sequence(lit(0), length(first_name)), lambda n: left(first_name, n)
    )
    # Two spellings within one edit become equal when at most one letter is deleted from each.
    deletion_hashes = transform(
        sequence(lit(1), length(surname) + 1),
        lambda position: xxhash64(
            "name.gender", overlay(surname, lit(""), position, 1)
        ),
    )
    deletion_hash = explode(array_distinct(deletion_hashes)).alias("stem")

    shorter_names = names.select(
        first_name.alias("beginning"), deletion_hash, col("name").alias("other")
    )
    longer_names = names.withColumn("beginning", explode(prefixes))
    first_names = names.select(first_name.alias("beginning")).distinct()
    longer_names = join_summary(longer_names, first_names, ["beginning"], "left_semi")
    name, other = col("name"), col("other")
    return (
        longer_names.select("*", deletion_hash)
        .join(shorter_names.hint("merge"), ["beginning", "stem"])
        .filter(levenshtein(surname, other["surname"]) <= 1)
        .filter(col("is_shared") | (name != other))
        .select(stack(lit(2), name, other, other, name).alias("name", "other"))
        .distinct()
    )


def _all_not_null(fields: tuple[str, ...]) -> Column:
    return least(lit(True), *map(isnotnull, fields))


def _blocking_key(
    name: str, offered: list[Column], field_values: dict[str, Column]
) -> Column:
    """Build a key from a name, the candidate's non-null flags and the values of shared fields."""
    compared_values = [
        field_values.get(field, lit(None)).cast("string")
        for field in _MATCH_FIELD_SETS[-1]
    ]
    parts = {
        "name": col(name),
        "offered": array(*offered),
        "compared": array(*compared_values),
    }
    return struct(*[part.alias(label) for label, part in parts.items()])


def _build_match_candidates(identities: DataFrame) -> DataFrame:
    """Emit candidates at a career's last season and probes at its first, keyed by `signature`."""
    similar_names = materialize(_find_similar_names(identities), "alike-names").hint(
        "merge"
    )
    not_null_flags = [isnotnull(field) for field in _MATCH_FIELD_SETS[-1]]
    candidate_keys, probe_keys = [], []
    for fields in _MATCH_FIELD_SETS:
        field_values = {field: col(field) for field in fields}
        candidate_keys.append(
            when(
                _all_not_null(fields),
                _blocking_key("name", not_null_flags, field_values),
            )
        )
        # Probe candidates that have exactly these fields. If too few are shared, no key matches.
        candidate_flags = [lit(field in fields) for field in _MATCH_FIELD_SETS[-1]]
        for height_offset in range(-_HEIGHT_TOLERANCE, _HEIGHT_TOLERANCE + 1):
            if "height_inches" in fields:
                field_values["height_inches"] = (
                    col("height_inches").cast("long") + height_offset
                )
            probe_keys.append(_blocking_key("other", candidate_flags, field_values))

    def explode_signatures(
        df: DataFrame, signatures: list[Column], season_col: str, is_candidate: bool
    ) -> DataFrame:
        signature = explode(array_distinct(array_compact(array(*signatures))))
        exploded = df.select(signature, season_col, lit(is_candidate), *PLAYER_KEY)
        return exploded.toDF("signature", "season", "is_offer", *PLAYER_KEY)

    candidates = explode_signatures(
        identities.join(similar_names, "name", "left_semi"),
        candidate_keys,
        "last_season",
        True,
    )
    probes = explode_signatures(
        identities.join(similar_names, "name"), probe_keys, "first_season", False
    )
    return materialize(candidates.union(probes), "signatures")


def find_career_continuations(dim_player: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each player key that continues an earlier one, with the fields that matched."""
    identities = _build_player_identities(dim_player, rosters)
    season = col("season")
    is_candidate = col("is_offer")
    sort_keys = [
        season,
        when(season.isNull(), col("person_key")),
        is_candidate,
        "person_key",
    ]
    sorted_blocks = OrderedGroups.of(
        _build_match_candidates(identities), ["signature"], sort_keys
    )
    numbered = sorted_blocks.with_running_count("n_offers", is_candidate).rows
    career = struct(season, col("person_key").alias("earlier_key")).alias("career")
    candidates = numbered.filter(is_candidate).select("signature", "n_offers", career)
    links = (
        numbered.filter(~is_candidate)
        .join(candidates.hint("merge"), ["signature", "n_offers"])
        .groupBy(*PLAYER_KEY)
        .agg(F.max("career")["earlier_key"].alias("earlier_key"))
    )

    earlier_players = identities.select(
        "gender", col("person_key").alias("earlier_key"), struct("*").alias("earlier")
    )
    earlier = col("earlier")
    labels = {
        **dict(zip(_LOCATION_FIELDS, _LOCATION_FIELDS)),
        "height_inches": "height",
    }
    matched_fields = [
        when(isnotnull(field) & earlier[field].isNotNull(), labels[field])
        for field in labels
    ]
    linked = links.join(identities.hint("merge"), PLAYER_KEY)
    linked = linked.join(earlier_players.hint("merge"), ["gender", "earlier_key"])
    return linked.select(
        *PLAYER_KEY,
        "full_name",
        "first_season",
        earlier["last_season"].alias("earlier_last_season"),
        "earlier_key",
        earlier["full_name"].alias("earlier_name"),
        concat_ws(",", *matched_fields).alias("agrees_on"),
    )


def link_careers(dim_player: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return `find_career_continuations` plus `career_key`, the first key in each person's chain."""
    links = materialize(find_career_continuations(dim_player, rosters), "links")
    edges = links.withColumns(
        {
            "source": node_id("gender", "person_key"),
            "target": node_id("gender", "earlier_key"),
        }
    )
    component_edges = edges.join(
        connected_components(edges).withColumnRenamed("node", "source"), "source"
    )
    # Every key has at most one earlier key, so each component has exactly one root.
    root_keys = (
        component_edges.join(
            edges.select(col("source").alias("target")), "target", "left_anti"
        )
        .select("component", col("earlier_key").alias("career_key"))
        .distinct()
    )
    return join_summary(component_edges, root_keys, ["component"]).select(
        *links.columns, "career_key"
    )
