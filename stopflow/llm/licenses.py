"""Licence scanning by sentence rules (German, Manabe and Inoue, 2010), in DataFrame functions.

A text's legal sentences are normalised and mapped to identifiers of known sentences, and that
sequence is matched against ordered rules. It is one expression per row, with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.columns import let, map_lookup
from stopflow.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    NON_GRANT_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A sentence ends at a stop that is no abbreviation's, at a colon that ends its line, at a line
# without letters, and before a line that opens a notice. Other line breaks are only wrapping.
_SENTENCE_END = "|".join(
    [
        r"[.!?](?<!\bv\.)(?<!\bver\.)\s",
        r":[ \t\r]*+\n",
        r"\n[ \t\r#*/;-]*+\n",
        r"\n(?=[ \t#*/;-]*+(?:license:|licensed under|spdx-|copyright (?:\(c\)|©|\d)))",
    ]
)

# The owner's claim that often opens a licence is a part of it, and not a reservation of its own.
_OWNER = r"(?:<copyright><rights_reserved>(?:<unknown>){0,2})?"


def _has_legal_terms(lowered: Column) -> Column:
    stems = [stem for stem in LEGAL_STEMS if " " not in stem]
    phrases = [stem.split() for stem in LEGAL_STEMS if " " in stem]
    wrapped = (
        lowered.contains(first) & lowered.rlike(rf"{first}\W++{last}")
        for first, last in phrases
    )
    return reduce(or_, [*map(lowered.contains, stems), *wrapped])


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"[^a-z\p{L}\p{N}]++", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """The known sentences that a normalised one is or holds, each in angle brackets."""

    def found(patterns: dict[str, str]) -> list[Column]:
        return [
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), f"<{name}>")
            for name, pattern in patterns.items()
        ]

    known = F.regexp_replace(
        F.concat_ws("", *found(SENTENCE_PATTERNS)), "^$", "<unknown>"
    )
    return F.coalesce(*found(NON_GRANT_PATTERNS), known)


def _build_sentence_sequence(lowered: Column) -> Column:
    sentences = F.filter(F.split(lowered, _SENTENCE_END), _has_legal_terms)
    identifiers = F.transform(
        F.transform(sentences, _normalise_sentence), _match_sentence_ids
    )
    return F.when(_has_legal_terms(lowered), F.array_join(identifiers, "")).otherwise(
        ""
    )


def _apply(sequence: Column, rule: LicenseRule) -> Column:
    steps = (
        f"(?:<(?:{names.rstrip('?')})>){'?' * names.endswith('?')}"
        for names in rule.sentences.split()
    )
    return F.regexp_replace(sequence, _OWNER + "".join(steps), f"[{rule.license}]")


def _match_license_rules(sequence: Column) -> Column:
    strictness = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}

    def described(licenses: Column) -> Column:
        strictest = F.array_max(
            F.transform(licenses, lambda name: map_lookup(strictness, name))
        )
        unmatched = F.when(sequence == "", "none").otherwise("unknown")
        return F.struct(
            licenses.alias("licenses"),
            F.coalesce(F.get(F.lit(list(CATEGORIES)), strictest), unmatched).alias(
                "category"
            ),
            F.regexp_extract_all(sequence, F.lit(r"<(\w+)>")).alias("sentence_ids"),
        )

    matched = F.regexp_extract_all(
        reduce(_apply, RULES, sequence), F.lit(r"\[([^\]]+)\]")
    )
    return let(F.array_distinct(matched), described)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add what each whole ``text`` says about its licence.

    - ``licenses``: the distinct licences whose rules match, in the order of the text;
    - ``category``: that of the most restrictive one; ``unknown`` if there are legal sentences but
      no rule matches, and ``none`` if there are none, as in a null or empty text;
    - ``sentence_ids``: the identifiers of the legal sentences, in order.

    Where rules compete for a sentence, the earlier rule wins. Repeated rows stay, other columns
    pass through unless a result replaces them, and an empty table stays empty.
    """
    findings = let(let(F.lower("text"), _build_sentence_sequence), _match_license_rules)
    others = docs.drop("licenses", "category", "sentence_ids")
    return others.select("*", F.inline_outer(F.array(findings)))
