"""Detect PII and secrets in text with regular expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import eval_once

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura Linda "
        "Lucía Maria Marie Mary Monika Olivia Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Daniel David Eduardo François George Jacques James Javier John José Joseph Juan Jürgen "
        "Klaus Michael Miguel Paul Peter Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Access key prefixes of well-known services.
KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk-|sk_live_|xox[abp]-"

# Mentions never start mid-word or with a short lowercase word. Skipping those positions avoids most of the matching.
_MENTION_START = r"(?<![A-Za-z0-9])(?![a-zß-ÿ]{0,19}+[.,]?\s)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN = r"(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+"
_CAPITALISED = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++"
_SURNAME = f"{_CAPITALISED}(?:-{_CAPITALISED})?"
_NO_LETTER_BEFORE = r"(?<!\p{L})"
_NAME_START = rf"(?=\p{{Lu}}){_NO_LETTER_BEFORE}"
_NAME_END = r"(?![\p{L}\p{N}])"
_LOWER_CASE_WORD = r"(?<= )\p{Ll}++(?=[,.;:!?]?(?:\s|$))"
# For performance, each long lookbehind is guarded by a short one that nearly always fails.
_AFTER_SECRET_NAME = r"""(?<=[=:"']|[=:] )(?<=(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?)"""
_TITLES_WITH_PERIOD = "Mr|Mrs|Ms|Dr|Prof|Sr|Sra"
_TITLES_WITHOUT_PERIOD = "Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur|Señor|Señora"
_AFTER_TITLE = rf"(?<={_NO_LETTER_BEFORE}(?:{_TITLES_WITH_PERIOD})\. )"
_NO_TITLE = f"(?!(?:{_TITLES_WITH_PERIOD}|{_TITLES_WITHOUT_PERIOD}){_NAME_END})"
# Initials and particles that can appear between the words of a full name.
_NAME_INFIXES = r"\p{Lu}\.|da|de|del|den|der|di|du|la|le|van|von"


@dataclass(frozen=True)
class _EntityPattern:
    """The regex for an entity type, with lookarounds that constrain its context."""

    kind: str
    pattern: str
    before: str = ""
    after: str = r"(?![A-Za-z0-9])"


@dataclass(frozen=True)
class PiiDetector:
    """Detects email and IP addresses, phone, card, bank and social security numbers, secrets and names.

    ``given_names`` lists the given names to match, grouped by script and gender with at least two per group. A
    surname is a capitalized word after a given name or a title. Once a full name is detected, its words are
    matched anywhere in that text, as in "Dr. Ada Q. van Vexley ... Vexley's". A word that also appears in
    lowercase is treated as an ordinary word, and matches only directly after a given name or a title.
    """

    given_names: Mapping[tuple[str, str], Sequence[str]] = field(
        default_factory=lambda: GIVEN_NAMES
    )

    def __post_init__(self) -> None:
        names = list(chain.from_iterable(self.given_names.values()))
        too_few_names = not names or any(
            len(group) < 2 for group in self.given_names.values()
        )
        if (
            too_few_names
            or len(set(names)) < len(names)
            or not all(map(str.isalpha, names))
        ):
            raise ValueError(
                "Given names must be distinct single words, at least two for each script and gender"
            )

    def scan(self, text: Column) -> Column:
        """Return a struct of the entity ``mentions`` in order and the ``gaps`` before, between and after them."""

        def split_on_mentions(pattern: Column) -> Column:
            mentions = F.regexp_extract_all(text, pattern, 0)
            return F.struct(
                mentions.alias("mentions"), F.split(text, pattern).alias("gaps")
            )

        # The first alternative never matches. It keeps the group from matching everywhere if there are no names.
        surnames = F.concat_ws("|", F.lit("(?!)"), self._surnames_in(text))
        prefix = f"{_MENTION_START}(?:{self._any_form}|{_NAME_START}(?:"
        suffix = f"){_NAME_END})"
        return eval_once(
            F.concat(F.lit(prefix), surnames, F.lit(suffix)), split_on_mentions
        )

    def has_mention(self, text: Column) -> Column:
        """Return whether the text contains an entity mention, or false for null text."""
        return F.coalesce(
            text.rlike(f"{_MENTION_START}(?:{self._any_form}|{self._full_name})"),
            F.lit(False),
        )

    def kind_of(self, mention: Column) -> Column:
        """Return the first entity type whose pattern matches the whole mention."""
        return F.coalesce(
            *(
                F.when(mention.rlike(f"^(?:{rule.pattern})$"), rule.kind)
                for rule in self._forms
            )
        )

    def _surnames_in(self, text: Column) -> Column:
        """Extract the distinct words of the text's full names, excluding those that also appear in lowercase."""

        def extract_surnames(full_names: Column) -> Column:
            name_words = F.regexp_extract_all(
                F.array_join(full_names, " "), F.lit(_CAPITALISED), 0
            )
            ordinary_words = F.transform(
                F.regexp_extract_all(text, F.lit(_LOWER_CASE_WORD), 0), F.initcap
            )
            return F.when(
                F.size(full_names) > 0, F.array_except(name_words, ordinary_words)
            )

        return eval_once(
            F.regexp_extract_all(text, F.lit(self._full_name), 1), extract_surnames
        )

    @property
    def _given(self) -> str:
        return "|".join(chain.from_iterable(self.given_names.values()))

    @property
    def _full_name(self) -> str:
        """Regex for a title or given name followed by one to three name words, which are captured as group 1."""
        prefix = rf"(?:{_TITLES_WITH_PERIOD})\.|{_TITLES_WITHOUT_PERIOD}|{self._given}"
        name_part = f"(?: (?:{_NAME_INFIXES})){{0,6}} {_NO_TITLE}{_SURNAME}{_NAME_END}"
        return f"{_NAME_START}(?:{prefix})((?:{name_part}){{1,3}})"

    @property
    def _any_form(self) -> str:
        return "|".join(
            f"{rule.before}(?:{rule.pattern}){rule.after}" for rule in self._forms
        )

    @property
    def _forms(self) -> list[_EntityPattern]:
        after_name = rf"(?<=\p{{Ll}} )(?<={_NO_LETTER_BEFORE}(?:{self._given}|{_TITLES_WITHOUT_PERIOD}) )"
        number_end = r"(?![A-Za-z0-9]|\.\d)"
        return [
            _EntityPattern(
                "email",
                f"{_EMAIL_LOCAL_CHAR}++@{_DOMAIN}",
                f"(?<!{_EMAIL_LOCAL_CHAR})",
                "",
            ),
            _EntityPattern(
                "ipv4", rf"(?:{_OCTET}\.){{3}}{_OCTET}", r"(?=\d)(?<!\d\.)", number_end
            ),
            _EntityPattern(
                "ipv6",
                f"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
            ),
            _EntityPattern(
                "card",
                r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
                r"(?=\d)(?<!\d\.)",
            ),
            _EntityPattern("ssn", r"\d{3}-\d\d-\d{4}"),
            _EntityPattern(
                "phone",
                r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
                r"(?=[\d+(])",
            ),
            _EntityPattern("phone", r"\+\d(?:[ ()-]{0,2}\d){8,14}", after=number_end),
            _EntityPattern(
                "iban", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
            ),
            _EntityPattern("secret", f"(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+"),
            _EntityPattern("given_name", self._given, _NAME_START, _NAME_END),
            _EntityPattern(
                "surname",
                _SURNAME,
                f"{_NAME_START}(?:{_AFTER_TITLE}|{after_name}){_NO_TITLE}",
                _NAME_END,
            ),
            _EntityPattern(
                "secret",
                r"(?=[A-Za-z/+_-]*+\d|[A-Za-z/+_-]{20})[A-Za-z0-9/+_-]{8,}+",
                _AFTER_SECRET_NAME,
            ),
        ]


def normalize_entity(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical form by stripping separators from numbers and lowercasing addresses.

    Phone numbers are reduced to their last nine digits so that they match with or without a country or trunk code.
    """
    stripped = F.regexp_replace(mention, "[^A-Z0-9]", "")
    return (
        F.when(kind == "phone", F.right(stripped, F.lit(9)))
        .when(kind.isin("card", "ssn", "iban"), stripped)
        .when(kind.isin("email", "ipv6"), F.lower(mention))
        .otherwise(mention)
    )
