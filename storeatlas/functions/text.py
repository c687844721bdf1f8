"""Store name similarity, normalization, and city and brand extraction."""

from __future__ import annotations

from storeatlas.functions.sql import literal

# Matches an entire name: an optional dash or one-word brand, followed by an uppercase phrase.
CITY_PATTERN = r"\A(?:- |[A-Z]+ )?([A-ZÀ-ÿ][A-ZÀ-ÿ \-']+)\z"

# Translation table from accented uppercase letters to their unaccented equivalents.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYY"


def similarity(left: str, right: str) -> str:
    """Return 1 - case-insensitive Levenshtein distance / max length; null if either input is null.

    The edit ratio is rounded half up to six decimals before subtraction, so seven edits in
    ten characters give exactly 0.3 and threshold comparisons behave as written.
    """
    return _similarity(
        f"upper({left}), upper({right})", f"length({left}), length({right})"
    )


def similarity_input(text: str) -> str:
    """Precompute the uppercased text, its length and the original length for repeated matching."""
    uppercased = f"upper({text})"
    return f"struct({uppercased} AS folded, length({uppercased}) AS width, length({text}) AS letters)"


def prepared_similarity(left: str, right: str) -> str:
    """Compute `similarity` from two `similarity_input` structs."""
    return _similarity(
        f"{left}.folded, {right}.folded", f"{left}.letters, {right}.letters"
    )


def similarity_from_edit_distance(edit_distance: str, lengths: str) -> str:
    """Compute `similarity` from the edit distance and the lengths of both strings."""
    return f"((1000000 - floor({edit_distance} * 1e6 / greatest({lengths}, 1) + 0.5D)) / 1e6)"


def _similarity(uppercased_pair: str, lengths: str) -> str:
    return similarity_from_edit_distance(f"levenshtein({uppercased_pair})", lengths)


def extract_city(name: str) -> str:
    """The likely city in a store name, or null: 'ZORVA ST-BELMIRE' gives 'ST-BELMIRE'."""
    return (
        f"nullif(upper(trim(regexp_extract({name}, {literal(CITY_PATTERN)}, 1))), '')"
    )


def name_key(name: str) -> str:
    """Trim and uppercase a name for exact matching."""
    return f"upper(trim({name}))"


def extract_brand(name: str) -> str:
    """Return the first word of a name in uppercase, or null for a blank name."""
    return f"nullif(upper(substring_index(ltrim({name}), ' ', 1)), '')"


def extract_words(name: str) -> str:
    """Tokenize a name into uppercase alphabetic words."""
    return rf"regexp_extract_all(upper({name}), r'[\p{{L}}\p{{M}}]+', 0)"


def normalize_name(name: str) -> str:
    """Uppercase a name, strip accents, replace runs of non-letters with one space, and trim."""
    translated = f"translate(upper({name}), {literal(ACCENTED)}, {literal(UNACCENTED)})"
    unaccented = rf"regexp_replace({translated}, r'\p{{M}}', '')"
    return rf"trim(regexp_replace({unaccented}, r'\P{{L}}+', ' '))"


def drop_first_word(name: str) -> str:
    """Drop the first word (the brand) from `normalize_name` output; a single word is unchanged."""
    return f"substr({name}, instr({name}, ' ') + 1)"


def drop_last_word(name: str) -> str:
    """Drop the last word (e.g. 'GARE') from `normalize_name` output; null for a single word."""
    return f"nullif(regexp_extract({name}, '^(.*) ', 1), '')"
