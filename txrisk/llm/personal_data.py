"""PII detection and deterministic, keyed generation of format-preserving surrogates.

An entity has the form ``kind:value``. The value is normalized for case and separators, so all
formats of the same number, address or surname map to the same entity.
"""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import date, datetime
from hashlib import shake_256
from typing import NamedTuple

# Common given names, by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Amanda Angela Anna Barbara Carmen Catherine Claire Claudia "
    "Cristina Deborah Dorothy Elizabeth Emily Emma Françoise Giulia Hannah Helen Isabel Isabelle "
    "Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary "
    "Melissa Michelle Monika Nancy Nathalie Olivia Patricia Rachel Rebecca Sabine Sandra Sarah "
    "Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher "
    "Daniel David Edward Francisco François George Giuseppe Hans Henry Jacques James Jason Javier "
    "John José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Luis Manuel Matthew Michael Miguel "
    "Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas Timothy William "
    "Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم",
    ("arabic", "male"): "أحمد إبراهيم خالد محمد مصطفى يوسف",
    ("hebrew", "female"): "אסתר לאה מרים רבקה רחל תמר",
    ("hebrew", "male"): "אברהם יוסף יעקב יצחק משה שמואל",
}
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra "
    "السيد السيدة الدكتور الدكتورة מר גברת"
).split()
_INTRODUCTIONS = [
    "My name is",
    "my name is",
    "Mein Name ist",
    "Je m['’]appelle",
    "Me llamo",
]
# A common Chinese, Japanese or Korean family name and optional given name, before an honorific.
_NAME_WITH_HONORIFIC = re.compile(
    "(王|李|张|刘|陈|杨|黄|赵|吴|周|佐藤|鈴木|高橋|田中|伊藤|渡辺|山本|中村|小林|加藤|김|박|최)"
    r"([\u4e00-\u9fff\uac00-\ud7a3]{0,2}?)(?=先生|女士|小姐|さん|様|氏| ?[씨님])"
)
# Vowels and consonants used to generate surrogates, by script.
_ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоуя", "бвгдзклмнпрстфхш"),
    "GREEK": ("αεηιοω", "βγδζθκλμνπρτφχ"),
    "ARABIC": ("اوي", "بتجحدرزسشصطعفقكلمنه"),
    "HEBREW": ("אוי", "בגדהזחטלסעקרשת"),
}
# The final vowel indicates the gender of most given names, so surrogates preserve it.
_LAST_VOWEL = re.compile(r"(?<=\w\w)[aeiouyаяαω]$")
# Gendered surname suffixes. These are preserved so that male and female forms share one stem.
_GENDERED_ENDING = re.compile(
    r"(?<=\w\w)(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|η|ας|sk[iay]|ov[aá]?)$"
)

_LETTERS = r"[^\W\d_]"
# The next word of a name, after any initials and particles.
_NAME_PART = re.compile(
    rf"[ -](?:(?:{_LETTERS}\.|van|von|de|der|di|la) ){{0,2}}((?:[OD]['’])?{_LETTERS}{{2,}})(?!\w)"
)
_WORD = re.compile(rf"(?<!\w)(?:[OD]['’])?{_LETTERS}+(?!\w)")
_MAX_NAME_PARTS = 5
_MAX_SURNAMES = 3
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_EMAIL_LOCAL_PART = r"(?<![\w.%+-])[\w.%+-]++(?:(?<=\b[OoDd])'[\w.%+-]++)?"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_PART}{_AT}(?:[\w-]+{_DOT})+{_LETTERS}{{2,}}")
_DIGIT = re.compile("[0-9]")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER = re.compile(
    rf"""(?<![\w+])(?<!\d\.)(?:
        (?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})
      | (?P<card>\d{{4}}(?:[ -]?\d{{4}}){{3}}|[2-6]\d{{12,18}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}})
      | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
      | (?P<iban>[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?:\ [A-Z\d]{{4}}){{2,7}}(?:\ \d{{1,3}})?))
      | (?:\+?1[ .-]?)?(?P<phone>(?:\(\d{{3}}\)\ ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})
      | \+(?:[17]|\d{{2,3}}(?=[ .(-])|\d\d)[ .-]?(?P<phone_abroad>(?:[ .-]?\(?\d\)?){{6,11}}\d)
      | 0(?=(?:[ ./-]?\d){{9}})
        (?P<phone_home>[1-9]\d{{0,3}}(?P<gap>[ ./-])\d{{2,8}}(?:(?P=gap)\d{{2,4}}){{0,3}})
      | (?P<street>[1-9]\d{{0,4}}(?:\ [A-Z][a-z]+){{1,3}}?)
        \ (?:Street|Road|Avenue|Boulevard|Lane|Drive|Rd|Ave|Blvd)
    )(?!\w|\.\d)""",
    re.VERBOSE | re.ASCII,
)
_NATIONAL_PHONE_LENGTHS = range(9, 12)
# Values that can only be identified as PII by a preceding label.
_LABEL_END = r"\.?(?:\ (?i:number|no\.?|nr\.?|is|on|am|le|el)){0,2}\ ?[:#]?\ ?"
_LABELLED_VALUE = re.compile(
    rf"""\b(?=[BDFGMNPRSTbdfgmnprst])(?:
        (?i:t[eé]l|t[eé]l[eé](?:phone|fono?)|phone|mobile|fax){_LABEL_END}
        0?(?P<phone>[1-9]\d\d(?:\d{{4,8}}|[ .-]\d{{4}}))(?!\ \d)
      | (?i:ssn|social\ security){_LABEL_END}(?P<ssn>\d{{3}}\ ?\d\d\ ?\d{{4}})
      | (?i:passe?port|pasaporte|reisepass){_LABEL_END}(?P<passport>[A-Z]{{0,3}}\d[A-Z\d]{{5,8}})
      | (?i:born|dob|birth|birthday|geboren|née?|nacid[oa]){_LABEL_END}
        (?P<birth>\d{{1,4}}[./-]\d\d?[./-]\d{{1,4}}
          | (?:\d\d?\ [A-Z][a-z]+|[A-Z][a-z]+\ \d\d?,)\ \d{{4}})
    )(?!\w|[.-]\d)""",
    re.VERBOSE | re.ASCII,
)
_DATE_FORMATS = (
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d %B %Y",
    "%B %d, %Y",
)
_BIRTH_YEARS = range(1900, 2100)
# German, French and Spanish street addresses, and the words in them that surrogates preserve.
_GERMAN_STREETS = r"stra(?:ß|ss)e|str\.|gasse|allee"
_FRENCH_STREETS = "rue|avenue|boulevard|chemin"
_SPANISH_STREETS = "Calle|Avenida|Paseo"
_ARTICLES = r"(?:\ (?:de[ls]?|du|las?|los)\b){0,2}"
_STREET_NAME = rf"{_ARTICLES}(?:[ -][A-ZÁÉ]{_LETTERS}+){{1,3}}"
_STREET_PATTERNS = [
    re.compile(
        rf"[A-ZÄÖÜ](?<!\w.)[a-zäöüß]{{2,30}}(?:{_GERMAN_STREETS}) [1-9][0-9]{{0,2}}\b"
    ),
    re.compile(rf"[1-9](?<!\w.)[0-9]{{0,3}},? (?:{_FRENCH_STREETS}){_STREET_NAME}"),
    re.compile(rf"(?:{_SPANISH_STREETS}){_STREET_NAME},? [1-9][0-9]{{0,2}}\b"),
]
_STREET_WORDS = re.compile(
    rf"(?i)(?:{_GERMAN_STREETS}|\b(?:{_FRENCH_STREETS}|{_SPANISH_STREETS}){_ARTICLES})(?= )"
)
_HEX = "[0-9A-Fa-f]"
_DEVICE_ADDRESS = re.compile(
    rf"""(?<![\w:-])(?:
        (?P<mac>{_HEX}{{2}}(?P<gap>[:-]){_HEX}{{2}}(?:(?P=gap){_HEX}{{2}}){{4}})
      | (?P<ipv6>(?!0){_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{2,7}})
    )(?![:.-]?\w)""",
    re.VERBOSE | re.ASCII,
)
# A non-zero group of an IPv6 address, excluding leading zeros.
_NONZERO_HEX_GROUP = re.compile(f"[1-9A-Fa-f]{_HEX}*")
# After this many collisions, stop preserving the length, since few values of that length are left.
_ATTEMPTS_PER_LENGTH = 4


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str

    @property
    def entity(self) -> str:
        return f"{self.kind}:{self.value}"


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalize_identifier(raw: str) -> str:
    return "".join(filter(str.isalnum, raw)).lower()


def _deobfuscate_email(raw: str) -> str:
    return re.sub(_DOT, ".", re.sub(_AT, "@", raw))


def _find_emails(text: str) -> Iterator[Mention]:
    if any(marker in text for marker in ("@", "at]", "at)")):
        for match in _EMAIL.finditer(text):
            yield Mention(*match.span(), "email", _deobfuscate_email(match[0]).lower())


def _parse_date(raw: str) -> tuple[date, str] | None:
    """Return the parsed date and its format, or None. Ambiguous slash dates are month-first."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(raw, date_format).date(), date_format
    return None


def _find_labelled_values(text: str) -> Iterator[Mention]:
    for match in _LABELLED_VALUE.finditer(text):
        kind = match.lastgroup
        raw = match[match.lastgroup]
        if kind != "birth":
            yield Mention(*match.span(kind), kind, _normalize_identifier(raw))
        elif (parsed := _parse_date(raw)) and parsed[0].year in _BIRTH_YEARS:
            yield Mention(*match.span(kind), kind, parsed[0].isoformat())


def _find_street_addresses(text: str) -> Iterator[Mention]:
    for pattern in _STREET_PATTERNS:
        for match in pattern.finditer(text):
            yield Mention(*match.span(), "street", match[0].lower())


def _numbers(text: str) -> Iterator[Mention]:
    for match in _NUMBER.finditer(text):
        kind = match.lastgroup.partition("_")[0]
        raw = match[match.lastgroup]
        value = raw.lower() if kind in ("ip", "street") else _normalize_identifier(raw)
        if (
            match.lastgroup == "phone_home"
            and len(value) not in _NATIONAL_PHONE_LENGTHS
        ):
            continue
        if kind != "iban" or iban_remainder(value) == 1:
            yield Mention(*match.span(match.lastgroup), kind, value)


def _find_device_addresses(text: str) -> Iterator[Mention]:
    """Yield MAC addresses, and IPv6 addresses with at least three non-zero groups."""
    for match in _DEVICE_ADDRESS.finditer(text):
        if match["mac"]:
            yield Mention(*match.span(), "mac", _normalize_identifier(match[0]))
        elif len(_NONZERO_HEX_GROUP.findall(match[0])) >= 3:
            with suppress(ipaddress.AddressValueError):
                yield Mention(
                    *match.span(), "ipv6", ipaddress.IPv6Address(match[0]).exploded
                )


def _substitute_character(character: str, draw: int) -> str:
    """Replace a digit with a digit, or a letter with a vowel or consonant of the same script."""
    if character.isdigit():
        return string.digits[draw % 10]
    if not character.isalpha():
        return character
    if alphabet := _ALPHABETS.get(unicodedata.name(character, "").partition(" ")[0]):
        vowels, consonants = alphabet
        letters = (
            vowels
            if unicodedata.normalize("NFD", character)[0] in vowels
            else consonants
        )
    else:
        nearby_chars = (
            chr(ord(character) & ~0x3F | low_bits) for low_bits in range(64)
        )
        letters = [letter.lower() for letter in nearby_chars if letter.isalpha()]
    return letters[draw % len(letters)]


def _keyed_random_values(key: bytes, message: str, count: int) -> list[int]:
    """Derive deterministic pseudorandom 16-bit integers from the key and message."""
    data = shake_256(hmac.digest(key, message.encode(), "sha256")).digest(2 * count)
    return [high << 8 | low for high, low in zip(data[::2], data[1::2])]


def _generate_ipv6_surrogate(address: str, draws: list[int], widen: bool) -> str:
    """Randomize an IPv6 address, preserving the first group (the address type) and zero groups.

    Group widths are also preserved unless ``widen`` is set.
    """

    def replace_group(group: re.Match) -> str:
        if group.start() < 4 or group[0] == "0000":
            return group[0]
        width = 4 if widen else len(group[0].lstrip("0"))
        pool = range(16 ** (width - 1), 16**width)
        return f"{pool[draws[group.start()] % len(pool)]:04x}"

    return re.sub(f"{_HEX}+", replace_group, address)


def generate_surrogate(key: bytes, entity: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity, given a key and a zero-based attempt."""
    kind, _, value = entity.partition(":")
    extra_chars = attempt // _ATTEMPTS_PER_LENGTH
    if kind in ("email", "phone", "street", "surname"):
        value = next(filter(str.isalnum, value)) * extra_chars + value
    draws = _keyed_random_values(key, f"{attempt}:{entity}", len(value))
    surrogate = "".join(map(_substitute_character, value, draws))

    if kind == "email":
        # Generate the domain separately so that addresses on the same domain still share one.
        domain, _, tld = value.partition("@")[2].rpartition(".")
        new_domain = "".join(
            map(
                _substitute_character,
                domain,
                _keyed_random_values(key, f"domain:{domain}", len(domain)),
            )
        )
        surrogate = f"{surrogate.partition('@')[0]}@{new_domain}.{tld}"
    elif kind == "surname" and _LAST_VOWEL.search(value):
        surrogate = surrogate[:-1] + value[-1]
    elif kind == "phone" and value[0] != "0":
        surrogate = f"{2 + draws[0] % 8}{surrogate[1:]}"
    elif kind == "street":
        surrogate = re.sub(r"\b0", str(1 + draws[0] % 9), surrogate)
        for word in _STREET_WORDS.finditer(value):
            surrogate = surrogate[: word.start()] + word[0] + surrogate[word.end() :]
    elif kind == "mac":
        surrogate = "".join(f"{draw % 16:x}" for draw in draws)
    elif kind == "ipv6":
        surrogate = _generate_ipv6_surrogate(value, draws, widen=extra_chars > 0)
    elif kind == "ip":
        by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        pools = [
            range(256) if extra_chars else by_width[len(octet)]
            for octet in value.split(".")
        ]
        surrogate = ".".join(
            str(pool[draw % len(pool)]) for pool, draw in zip(pools, draws)
        )
    elif kind == "card":
        payload = value[0] + surrogate[1:-1]
        surrogate = (
            f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        )
    elif kind == "iban":
        country, account = value[:2], surrogate[4:]
        surrogate = (
            f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
        )
    return f"{kind}:{surrogate}"


def apply_original_format(original: str, kind: str, value: str) -> str:
    """Format a value with the separators and casing of the original."""
    if kind == "birth":
        date_str = date.fromisoformat(value).strftime(_parse_date(original)[1])
        return (
            re.sub(r"\b0", "", date_str)
            if re.search(r"\b\d\b|[a-z]", original)
            else date_str
        )
    if kind == "email" and (plain := _deobfuscate_email(original)) != original:
        separators = iter(re.findall(f"{_AT}|{_DOT}", original))
        return re.sub(
            "[@.]",
            lambda _: next(separators),
            apply_original_format(plain, kind, value),
        )
    if kind == "ipv6":
        groups = iter(_NONZERO_HEX_GROUP.findall(value))
        value = _NONZERO_HEX_GROUP.sub(lambda _: next(groups), original)
    elif kind in ("card", "iban", "mac", "passport", "phone", "ssn"):
        chars = iter(value)
        value = "".join(
            next(chars) if old.isalnum() else old for old in original
        ) + "".join(chars)
    if original.isupper():
        return value.upper()
    upper_indices = {i for i, character in enumerate(original) if character.isupper()}
    return "".join(
        new.upper() if i in upper_indices else new for i, new in enumerate(value)
    )


class PiiDetector:
    """Detects names, email, network and street addresses, and phone, bank and identity numbers.

    A name starts with a title, an introduction or a known given name, followed by capitalized
    words. An all-caps name ends at the first surname. In caseless scripts, only known given names
    may follow, plus one surname after a title. Once a name is detected in a text, standalone uses
    of its given name or surname also match. East Asian names require an honorific each time. Dates
    of birth, passport numbers and numbers without their usual separators require a label such as
    "born".
    """

    def __init__(self, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES):
        names = [
            name for name_list in given_names.values() for name in name_list.split()
        ]
        self._given = {name.lower() for name in names}
        variants = map(re.escape, dict.fromkeys([*names, *map(str.upper, names)]))
        prefixes = [*(rf"{title}\.?" for title in _TITLES), *_INTRODUCTIONS, *variants]
        self._opener = re.compile(f"(?:{'|'.join(prefixes)})(?=[ -])")

    def _name_part(self, start: int, word: str) -> Mention:
        if word.lower() in self._given:
            return Mention(start, start + len(word), "given", word.lower())
        suffix = _GENDERED_ENDING.search(word.lower())
        stem = word[: -len(suffix[0])] if suffix else word
        return Mention(start, start + len(stem), "surname", stem.lower())

    def _full_name(self, text: str, prefix: re.Match) -> list[Mention]:
        """Parse given names and surnames, starting from a title, introduction or given name."""
        has_title = prefix[0].lower() not in self._given
        parts = [] if has_title else [self._name_part(prefix.start(), prefix[0])]
        is_cased = prefix[0].lower() != prefix[0].upper()
        max_surnames = 1 if prefix[0].isupper() else _MAX_SURNAMES
        pos, num_surnames = prefix.end(), 0
        while len(parts) < _MAX_NAME_PARTS and (part := _NAME_PART.match(text, pos)):
            word = part[1]
            if is_cased:
                is_name_part = word[0].isupper() and num_surnames < max_surnames
            else:
                is_name_part = not num_surnames and (has_title or word in self._given)
            if not is_name_part or word in _TITLES:
                break
            parts.append(self._name_part(part.start(1), word))
            num_surnames += parts[-1].kind == "surname"
            pos = part.end()
        return parts if pos > prefix.end() else []

    def _names(self, text: str) -> Iterator[Mention]:
        name_entities = {
            part.entity
            for prefix in self._opener.finditer(text)
            if not text[max(prefix.start() - 1, 0) : prefix.start()].isalnum()
            for part in self._full_name(text, prefix)
        }
        for word in _WORD.finditer(text) if name_entities else ():
            if not word[0][0].islower():
                mention = self._name_part(word.start(), word[0])
                if mention.entity in name_entities:
                    yield mention
        for name in () if text.isascii() else _NAME_WITH_HONORIFIC.finditer(text):
            for part in filter(name.group, (1, 2)):
                yield Mention(*name.span(part), "surname", name[part])

    def mentions(self, text: str) -> list[Mention]:
        """Return mentions in text order, resolving overlaps by earliest start, then longest."""
        matches = [*_find_emails(text), *self._names(text)]
        if _DIGIT.search(text):
            matches += [
                *_numbers(text),
                *_find_labelled_values(text),
                *_find_street_addresses(text),
                *_find_device_addresses(text),
            ]
        non_overlapping: list[Mention] = []
        for mention in sorted(
            matches, key=lambda mention: (mention.start, -mention.end)
        ):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        return non_overlapping
