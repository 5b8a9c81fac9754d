"""Recognising licences sentence by sentence (German, Manabe and Inoue, 2010).

A text is split into sentences. The legal ones are normalised and replaced by the identifiers of
the known sentences in them, and ordered rules then rewrite runs of identifiers into licences. All
of it is built-in SQL functions on one row at a time: no Python runs and nothing is shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_sort,
    coalesce,
    col,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfcast.llm.cluster import with_struct_fields
from shelfcast.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LEGAL_FRAGMENTS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "Unknown"
# A sentence ends at its mark, unless that closes "v." as in "v. 2.0", or at an empty line.
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.|!!)\s|\n[ \t\r#*/]*+\n"
# One spelling, full stops only inside numbers, and one space for all else between words.
NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Add to every row the licences that its whole text states.

    ``sentence_ids`` lists the legal sentences in order, with "Unknown" for one that matches no
    pattern. ``licenses`` is sorted and distinct. ``license_category`` is the most restrictive of
    their categories, or "unknown" if legal sentences fit no rule, or "none". A null or empty
    text has no sentence.

    Repeated rows stay, columns named like an output are replaced, and an empty table stays empty.
    """
    identifiers = flatten(
        transform(
            _extract_legal_sentences(col("text")),
            lambda one: _match_sentence_ids(one, sentences),
        )
    )
    # Binding the identifiers to a lambda variable has them computed once.
    findings = transform(
        array(identifiers), lambda ids: _match_license_rules(ids, rules)
    )[0]
    return with_struct_fields(docs, findings)


def _extract_legal_sentences(text: Column) -> Column:
    def is_legal(passage: Column) -> Column:
        return reduce(or_, (passage.contains(fragment) for fragment in LEGAL_FRAGMENTS))

    legal_text = F.filter(array(lower(text.cast("string"))), is_legal)
    all_sentences = flatten(
        transform(legal_text, lambda whole: split(whole, SENTENCE_END_PATTERN))
    )
    return transform(F.filter(all_sentences, is_legal), _normalise_sentence)


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The known sentences in their order. Lines without a full stop put several into one."""
    places = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in sentences.items()
    ]
    found = sort_array(F.filter(array(*places), lambda match: match["place"] > 0))[
        "name"
    ]
    known = F.filter(
        array(found),
        lambda names: (size(names) > 0) & ~sentence.rlike(NEGATION_PATTERN),
    )
    return coalesce(get(known, 0), array(lit(UNKNOWN)))


def _match_license_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    def describe(matches: Column) -> Column:
        strictest = array_min(transform(matches, lambda match: match[0].cast("int")))
        category = get(lit(list(CATEGORIES)), strictest)
        unmatched = when(size(identifiers) > 0, "unknown").otherwise("none")
        names = transform(matches, lambda match: match[1])
        return struct(
            array_sort(array_distinct(names)).alias("licenses"),
            coalesce(category, unmatched).alias("license_category"),
            identifiers.alias("sentence_ids"),
        )

    sequence = format_string("<%s>", array_join(identifiers, "><"))
    for rule in rules:
        verdict = f"[{CATEGORIES.index(rule.category)} {rule.license}]"
        sequence = regexp_replace(sequence, _sequence_pattern(rule), verdict)
    rewritten = when(size(identifiers) > 0, sequence).otherwise("")
    verdicts = regexp_extract_all(rewritten, lit(r"\[(.*?)\]"))
    matches = transform(verdicts, lambda verdict: split(verdict, " ", 2))
    return transform(array(matches), describe)[0]


def _sequence_pattern(rule: LicenseRule) -> str:
    """A pattern over bracketed identifiers, in which any sentence may be repeated."""
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>)"
        + ("{0,50}+" if name.endswith("?") else "++")
        for name in rule.sentences
    )
