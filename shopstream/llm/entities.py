"""Regex patterns for detecting PII in text, and the given names used to detect person names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from shopstream.llm.columns import let

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily
        Emma Hannah Helga Isabel Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Monika
        Olivia Patricia Sarah Sofia Sophie Susan""",
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David Diego Francisco George Hans
        Jacques James Javier John Joseph Juan Klaus Lukas Matthew Michael Miguel Nicolas Paul Peter
        Pierre Richard Robert Stefan Thomas William""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел
        Сергей""",
    ("greek", "female"): "Αικατερίνη Άννα Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics that mark the following capitalised word as a name.
TITLES = (
    r"Mrs?\.?",
    r"Ms\.?",
    r"Dr\.",
    "Herr",
    "Frau",
    r"Mme\.?",
    "Monsieur",
    "Madame",
    r"Sra?\.",
)

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
_HEXTETS = "[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+)"
_CAPITALISED = (
    r"\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|'\p{Lu})?\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE_PATTERN = "|".join(TITLES)
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:token|secret|password|passwd|key)["']? ?[:=] ?["']?"""
)


@dataclass(frozen=True)
class EntityType:
    """A PII entity type: the mention regex (``shape``) and its leading lookarounds (``context``)."""

    name: str
    shape: str
    context: str = ""


# Ordered by precedence: if several types match, the first is used.
ENTITY_TYPES = (
    EntityType("email", r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@" + _DOMAIN),
    EntityType(
        "ipv4", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])", r"(?=[0-9])(?<![0-9]\.)"
    ),
    EntityType("ipv6", rf"{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}+::{_HEXTETS}{{0,4}}+"),
    EntityType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[0-9]{4}){1,5}(?: ?[0-9]{1,3})?",
    ),
    EntityType(
        "card",
        r"[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    ),
    EntityType("national_id", "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    EntityType(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .-]?[0-9]){7,14}",
    ),
    EntityType(
        "access_key",
        r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[\w-]{20,}+",
    ),
    EntityType(
        "name",
        _CAPITALISED,
        rf"(?=\p{{Lu}})(?:(?=(?:{_GIVEN_NAME_PATTERN}) \p{{Lu}})|(?<=[\p{{L}}.] )"
        rf"(?<={_START}(?=\p{{Lu}})(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) )(?!(?:{_TITLE_PATTERN}) ))",
    ),
    EntityType(
        "secret",
        r"(?=[\w+/-]*?[0-9])[\w+/-]{12,}+",
        rf"""(?<=["':=]|[:=] )(?<={_SECRET_ASSIGNMENT_PATTERN})""",
    ),
)

_ANY_ENTITY_PATTERN = "|".join(
    f"{entity.context}(?:{entity.shape})" for entity in ENTITY_TYPES
)


def classify_mention(mention: Column) -> Column:
    """Return the entity type name of an extracted mention."""
    return coalesce(
        *[
            when(mention.rlike(rf"\A(?:{entity.shape})\z"), entity.name)
            for entity in ENTITY_TYPES
        ]
    )


def build_entity_pattern(names: Column) -> Column:
    """Build a regex that matches any entity type, or any of ``names`` as a whole word."""
    alternatives = concat_ws("|", lit(_ANY_ENTITY_PATTERN), names)
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def find_mentions(text: Column) -> Column:
    """Return a struct of a text's ``mentions``, in order, and the distinct ``names`` among them.

    Given names and surnames are separate mentions. Once an adjacent title or given name identifies
    a word as a name, every occurrence of that word in the same text counts as a mention.
    """

    def extract_mentions(names: Column) -> Column:
        return regexp_extract_all(text, build_entity_pattern(names), 0)

    def rescan_with_names(initial_mentions: Column) -> Column:
        return let(
            array_distinct(
                F.filter(
                    initial_mentions,
                    lambda mention: classify_mention(mention) == "name",
                )
            ),
            lambda names: struct(
                when(size(names) > 0, extract_mentions(names))
                .otherwise(initial_mentions)
                .alias("mentions"),
                names.alias("names"),
            ),
        )

    return let(extract_mentions(array().cast("array<string>")), rescan_with_names)
