"""Pseudonymise personal data (PII) with realistic surrogates, using only built-in Spark functions.

An entity is identified by its type (``kind``) and normalized value (``core``): the lowercased
mention, with separators stripped for numeric types. A secret key seeds a surrogate of the same
type, which is then formatted to match each mention. All mentions of an entity therefore stay
consistent across the corpus. A candidate that collides with a real entity or another surrogate is
regenerated, so distinct entities stay distinct.

Digits map to digits, and vowels and consonants map to the same class in the same script. Given
names keep their gender, surnames their gendered suffix and email addresses their top-level domain.
Card numbers and IBANs get valid check digits.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shopstream.llm import entities
from shopstream.llm.columns import (
    characters,
    adaptive_join,
    let,
    row_key,
    temp_column_name,
)
from shopstream.plans.lineage import stage
from shopstream.plans.skew import LookupTable

# Replacement alphabet for each character class. The first matching class takes precedence.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHan}": "一人大山川木水火田石",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Prefixes and suffixes of the normalized value that are preserved in the surrogate.
_PREFIX_PATTERNS = {
    "access_key": r"\A(?:akia|asia|[a-z]++[_-])",
    "phone": r"\A\+[0-9]",
    "card": r"\A[0-9]",
    "iban": r"\A[a-z]{2}",
}
_SUFFIX_PATTERNS = {
    "email": r"\.[^.]++\z",
    "name": r"(?<=..)(?:[ое]ва?|ина?|ская|ский|ος|ου|ης|ας|ova|sk[ia])\z",
}
_NUMERIC_ENTITY_TYPES = ("phone", "card", "iban", "national_id")
_SEPARATOR = "[ ().-]"

# After this many collisions, treat the format as exhausted and add one character per retry.
_FORMAT_PRESERVING_ATTEMPTS = 4


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace each PII mention in ``text`` with its surrogate and add the count as ``n_entities``.

    Texts without mentions, including null and empty ones, are unchanged. Identical texts produce
    identical output regardless of id. Texts are shuffled only if the edits are too large to
    broadcast.

    Anyone with the ``key``, or the query plan containing its hash, can test guesses at the original
    values. Mentions are staged in the shared directory, which needs the same protection as the input.
    """
    detected = docs.select(
        row_key().alias("key"), inline(array(entities.find_mentions(col("text"))))
    )
    detected = stage(detected.filter(size("mentions") > 0).distinct())
    mentions = detected.select("key", posexplode("mentions").alias("place", "mention"))
    mapped = LookupTable(stand_ins(mentions, key), ["mention"]).join(mentions)
    ordered_surrogates = sort_array(collect_list(struct("place", "stand_in")))[
        "stand_in"
    ]
    edits = (
        mapped.groupBy("key")
        .agg(ordered_surrogates.alias("stand_ins"))
        .join(detected, "key")
    )

    temp_name = temp_column_name()
    edit = col(temp_name)
    edits = edits.select("key", struct("names", "stand_ins").alias(temp_name))
    segments = split("text", entities.build_entity_pattern(edit["names"]))
    parts = zip_with(
        segments, edit["stand_ins"], lambda text, repl: concat_ws("", text, repl)
    )
    results = {
        "text": when(edit.isNull(), col("text")).otherwise(concat_ws("", parts)),
        "n_entities": zeroifnull(array_size(edit["stand_ins"])).cast("long"),
    }
    return (
        adaptive_join(docs, row_key(), edits, "left")
        .withColumns(results)
        .drop(temp_name)
    )


def stand_ins(mentions: DataFrame, key: str) -> DataFrame:
    """Map each distinct ``mention`` to its surrogate in the ``stand_in`` column."""
    if not key:
        raise ValueError("stand-ins need a key that is not empty")
    mention, kind = col("mention"), col("kind")
    is_numeric = kind.isin(*_NUMERIC_ENTITY_TYPES)
    core = lower(when(is_numeric, _strip_separators(mention)).otherwise(mention))
    classified = (
        mentions.select("mention")
        .distinct()
        .withColumn("kind", entities.classify_mention(mention))
    )
    classified = stage(classified.withColumn("core", core))
    mapping = _assign_surrogates(
        classified.select("kind", "core").distinct(), _hash(key)
    )
    surrogate = col("new_core")
    formatted = when(is_numeric, _restore_separators(mention, surrogate)).otherwise(
        _restore_case(mention, surrogate)
    )
    return classified.join(mapping, ["kind", "core"]).select(
        "mention", formatted.alias("stand_in")
    )


def _assign_surrogates(originals: DataFrame, secret: str) -> DataFrame:
    """Assign each (``kind``, ``core``) a ``new_core`` that collides with no original or surrogate.

    When candidates collide within an attempt, the smallest ``core`` wins and only the others retry.
    The given name lists are too small to avoid real names, so those names are permuted instead.
    """
    mapped_name = when(
        col("kind") == "name", try_element_at(_given_name_mapping(secret), "core")
    )
    originals = originals.withColumn("new_core", mapped_name)
    pending = originals.filter("new_core IS NULL")
    assigned = originals.filter("new_core IS NOT NULL")
    collision_window = Window.partitionBy("kind", "new_core").orderBy(
        asc_nulls_first("core")
    )
    for attempt in count():
        reserved = originals.select("kind", "core").union(
            assigned.select("kind", "new_core")
        )
        candidates = _generate_candidates(pending, secret, attempt).union(
            reserved.selectExpr("kind", "NULL", "core")
        )
        candidates = candidates.withColumn(
            "won", row_number().over(collision_window) == 1
        )
        candidates = stage(candidates.filter("core IS NOT NULL"))
        assigned = assigned.union(candidates.filter("won").drop("won"))
        pending = candidates.filter("NOT won")
        if pending.isEmpty():
            return assigned


def _given_name_mapping(secret: str) -> Column:
    """Build a map that cyclically permutes each given name list, in an order seeded by the secret."""
    pairs = []
    for name_list in entities.GIVEN_NAMES.values():
        names = sorted(
            name_list.lower().split(), key=lambda name: _hash(f"{secret}:{name}")
        )
        pairs += [f"{name}:{names[index - 1]}" for index, name in enumerate(names)]
    return str_to_map(lit(",".join(pairs)))


def _generate_candidates(pending: DataFrame, secret: str, attempt: int) -> DataFrame:
    kind, core, seed, candidate = map(col, ("kind", "core", "seed", "drawn"))

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = [
            when(kind == k, regexp_extract(core, regex, 0))
            for k, regex in patterns.items()
        ]
        return coalesce(*cases, lit(""))

    keyed_hash = sha2(concat_ws(":", lit(secret), lit(attempt), kind, core), 384)
    df = pending.withColumns(
        {
            "seed": keyed_hash,
            "head": extract_affix(_PREFIX_PATTERNS),
            "tail": extract_affix(_SUFFIX_PATTERNS),
        }
    )
    body = expr(
        "substr(core, length(head) + 1, length(core) - length(head) - length(tail))"
    )
    pad_length = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    pad_char = when(kind == "name", left(core, lit(1))).otherwise("0")
    body = concat(repeat(pad_char, pad_length), body)
    is_hex = kind.isin("ipv6", "secret") & core.rlike(r"\A[0-9a-f:-]++\z")
    df = df.withColumn("drawn", concat("head", _scramble(body, seed, is_hex), "tail"))
    new_core = (
        when(kind == "card", let(candidate, _with_luhn_digit))
        .when(kind == "iban", let(candidate, _with_iban_check))
        .when(
            (kind == "ipv4") & lit(not pad_length),
            _surrogate_ipv4(core, seed, attempt > 1),
        )
        .otherwise(candidate)
    )
    return df.select("kind", "core", new_core.alias("new_core"))


def _seeded_randint(seed: Column, index: Column, upper_bound: Column) -> Column:
    return pmod(xxhash64(seed, index), upper_bound).cast("int")


def _scramble(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        alphabet = when(char.between("a", "f") & is_hex, "abcdef")
        for char_class, letters in _ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(char_class), letters)
        return let(
            alphabet.otherwise(char),
            lambda choices: substr(
                choices, _seeded_randint(seed, index, length(choices)) + 1, lit(1)
            ),
        )

    return concat_ws("", transform(characters(text), replace_char))


def _surrogate_ipv4(address: Column, seed: Column, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``any_width`` is set."""

    def generate_octet(original: Column, index: Column) -> Column:
        width = lit(0) if any_width else length(original)
        low = lit([1, 1, 10, 100])[width]
        high = lit([255, 10, 100, 255])[width]
        return (low + _seeded_randint(seed, index, high - low)).cast("string")

    return concat_ws(".", transform(split(address, r"\."), generate_octet))


def _with_luhn_digit(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return when(value > 9, value - 9).otherwise(value)

    payload = left(number, length(number) - 1)
    values = transform(characters(reverse(payload)), apply_weight)
    total = aggregate(values, lit(0), lambda acc, value: acc + value)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check(account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(account, lit(2))
    bban = substr(account, lit(5))
    remainder = aggregate(
        characters(concat(bban, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), bban)


def _restore_case(mention: Column, surrogate: Column) -> Column:
    """Apply the original mention's capitalization to the surrogate."""

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    return concat_ws(
        "", zip_with(characters(mention), characters(surrogate), match_case)
    )


def _restore_separators(mention: Column, surrogate: Column) -> Column:
    """Insert the original mention's separators into the surrogate and uppercase the result."""

    def replace_char(char: Column, index: Column) -> Column:
        offset = length(_strip_separators(left(mention, index)))
        return when(char.rlike(_SEPARATOR), char).otherwise(
            substr(surrogate, offset + 1, lit(1))
        )

    overflow = substr(surrogate, length(_strip_separators(mention)) + 1)
    return upper(concat_ws("", transform(characters(mention), replace_char), overflow))


def _strip_separators(number: Column) -> Column:
    return regexp_replace(number, _SEPARATOR, "")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
