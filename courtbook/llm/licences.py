"""Licence detection by sentence matching.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files", 2010. The scan is a single pass of column expressions, with no shuffle.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from courtbook.llm import licence_catalogue as catalogue
from courtbook.llm.licence_catalogue import CATEGORIES, Rule
from courtbook.llm.rows import pack_rows, text_or_empty, unpack_rows
from courtbook.operators.execution import with_column_once

UNKNOWN, NO_LICENCE = "unknown", "none"

# A blank line ends a sentence. A single line break does not, since licence headers are wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(v|ver|inc|ltd|co|corp|[a-z])\.)\s|\n[ \t\r#*/;-]*\n"
)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalogue.SENTENCE_PATTERNS,
    rules: Sequence[Rule] = catalogue.RULES,
    keywords: Sequence[str] = catalogue.KEYWORDS,
) -> DataFrame:
    """Detect licences anywhere in each text and add `licences`, `category` and `sentence_ids`.

    Sentences containing a keyword are normalised and labelled with the IDs of the patterns they
    match, in order of appearance. Unmatched legal wording is labelled `unknown` and interrupts the
    sequence, so a modified licence is not mistaken for the original. `licences` is sorted and
    deduplicated. `category` is the most restrictive category found. If no licence matches, it is
    `unknown` when there is legal wording and `none` otherwise, including for null and empty texts.
    Rows are scanned independently.
    """

    def has_keyword(sentence: Column) -> Column:
        return reduce(operator.or_, map(sentence.contains, keywords))

    sentences = split(lower(col("text")), _SENTENCE_END_PATTERN)
    normalised = transform(F.filter(sentences, has_keyword), _normalise_sentence)
    sentence_ids = flatten(
        transform(normalised, lambda s: _match_sentence_ids(s, sentence_patterns))
    )
    rows = with_column_once(
        pack_rows(docs, text=text_or_empty()), "sentence_ids", sentence_ids
    )
    rows = with_column_once(
        rows, "matched", _matching_rules(col("sentence_ids"), rules)
    )

    strictest_category = get(lit(list(CATEGORIES)), array_max("matched.strictness"))
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise(NO_LICENCE)
    return unpack_rows(
        rows,
        licences=array_sort(array_distinct("matched.licence")),
        category=coalesce(strictest_category, fallback_category),
        sentence_ids=col("sentence_ids"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in catalogue.NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the patterns that match a normalised sentence, ordered by position.

    Text without full stops may match several patterns. Unmatched legal wording yields `unknown`.
    """
    match_positions = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"), lit(name).alias("name")
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = array_sort(
        F.filter(array(*match_positions), lambda match: match["at"] > 0)
    )["name"]
    fallback_ids = F.filter(
        array(lit(UNKNOWN)), lambda _: sentence.rlike(catalogue.LEGAL_WORDING_PATTERN)
    )
    candidates = F.filter(array(matched_ids, fallback_ids), lambda ids: size(ids) > 0)
    return flatten(F.slice(candidates, 1, 1))


def _matching_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rules, each with its `licence` and `strictness`.

    Rules are applied in order and only match sentences not consumed by an earlier rule.
    """
    rule_records = [
        {
            "licence": rule.licence,
            "strictness": CATEGORIES.index(rule.category),
            "sequence": f"<{'><'.join(rule.sentences)}>",
        }
        for rule in rules
    ]
    schema = "array<struct<licence string, strictness int, sequence string>>"
    no_matches = array().cast(schema)

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc["left"], rule["sequence"], lit("<>"))
        next_state = make_state(remaining, array_append(acc["matched"], rule))
        return when(acc["left"].contains(rule["sequence"]), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    result = aggregate(
        from_json(lit(json.dumps(rule_records)), schema),
        make_state(sequence, no_matches),
        apply_rule,
    )
    return when(size(sentence_ids) > 0, result["matched"]).otherwise(no_matches)
