"""Transducers that normalise obfuscated identifiers while tracking each character's source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

# (start, end, replacement): replaces ``text[start:end]``.
type Edit = tuple[int, int, str]

# Cyrillic and Greek letters, dashes and full stops, each followed by the ASCII character that it resembles.
_HOMOGLYPHS = """
    аa еe оo рp сc уy хx ѕs іi јj ԁd һh ӏl ԛq ԝw
    АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ
    αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX
    ‐- ‑- ‒- –- −- 。. ｡.
"""

# The soft hyphen, zero-width spaces and joiners, and the byte-order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Unicode compatibility decomposition tags that cover styled variants of single ASCII characters.
_DECOMPOSITION_TAGS = (
    "<wide>",
    "<small>",
    "<font>",
    "<circle>",
    "<noBreak>",
    "<compat>",
)

# All styled variants and decimal digits are in the first two Unicode planes.
_LAST_CODE_POINT = 0x1FFFF

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_WORDS)})"

# Top-level domains for which "name at host.tld" may be an email address rather than prose.
_COMMON_TLDS = "com|org|net|edu|gov|mil|info|biz|io|co|eu|us|uk|ca|au|nz|de|fr|es|it|nl|ch|ru|jp|cn|in|br"

_FLAGS = re.ASCII | re.IGNORECASE
_EDGE_BEFORE = r"(?<!(?u:\w))"
_EDGE_AFTER = r"(?!(?u:\w))"
_SPELLED_DIGIT = re.compile(
    rf"{_EDGE_BEFORE}(?:({_DIGIT_WORD}){_EDGE_AFTER}((?:,? |-)(?={_DIGIT_WORD}{_EDGE_AFTER}))?"
    rf"|plus (?={_DIGIT_WORD}{_EDGE_AFTER}))",
    _FLAGS,
)
_BRACKETED_SEPARATOR = re.compile(
    r"[\[({<] {0,2}(?:(at|@)|dot|\.) {0,2}[\])}>] {0,2}", _FLAGS
)

_LABEL = r"[a-z0-9-]{1,63}+"
_ANY_DOT = r"(?: dot | \. |\.)"
_SPOKEN_HOST = re.compile(
    rf"(?P<at> at | @ ?|@ ?)(?P<host>(?:{_LABEL}{_ANY_DOT}){{1,8}}(?P<ending>[a-z]{{2,24}}))"
    rf"{_EDGE_AFTER}(?![.\w-]{{0,64}}@)",
    _FLAGS,
)
_SPOKEN_MAILBOX = re.compile(
    rf"{_EDGE_BEFORE}(?:[\w.%+-]++ dot ){{0,4}}[\w.%+-]*\w\Z", _FLAGS
)
_SPOKEN_IP = re.compile(
    rf"{_EDGE_BEFORE}(?:[0-9]{{1,3}}{_ANY_DOT}){{3}}[0-9]{{1,3}}{_EDGE_AFTER}", _FLAGS
)
_SPOKEN_SEPARATOR = re.compile(r"( at | ?@ ?)| dot | \. ", _FLAGS)
_COMMON_TLD_PATTERN = re.compile(_COMMON_TLDS, _FLAGS)
_MAILBOX_HINT = re.compile(r"[a-z]+[0-9._+]", _FLAGS)

# How far to search before the at sign: enough for a 64-character local part with four spelled-out dots.
_MAILBOX_LOOKBACK_CHARS = 80


class Rewrite:
    """The result of applying sorted, non-overlapping edits, with an offset mapping back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        segments, read_pos, write_pos = [], 0, 0
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in edits:
            segments += source[read_pos:start], replacement
            self._starts.append(write_pos + start - read_pos)
            read_pos = end
            write_pos = self._starts[-1] + len(replacement)
            self._edits.append((write_pos, start, end))
        self.text = "".join(segments) + source[read_pos:]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``position``."""
        write_pos, start, end = self._edits[bisect_right(self._starts, position) - 1]
        return (
            (start, end)
            if position < write_pos
            else (end + position - write_pos, end + position - write_pos + 1)
        )


class NormalisedText:
    """Text normalised by a chain of transducers, with the offset mapping of each step."""

    def __init__(self, source: str):
        self.text = source
        self._rewrites: list[Rewrite] = []

    def apply(self, edits: Iterable[Edit]) -> None:
        """Apply the edits from one transducer."""
        if edits := list(edits):
            self._rewrites.append(Rewrite(self.text, edits))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to its span in the source text."""
        for rewrite in reversed(self._rewrites):
            start = rewrite.origin(start)[0]
            end = rewrite.origin(end - 1)[1]
        return start, end


class Deobfuscator:
    """Normalises homoglyphs, then spelled-out digits, then bracketed and spelled-out forms of "at" and "dot"."""

    def __init__(self):
        self._plain = _build_normalisation_map()
        self._exotic = re.compile("[\u00a0\u00ad\u0100-\U0010ffff]")

    def normalise(self, source: str) -> NormalisedText:
        """Return the deobfuscated form of ``source``."""
        result = NormalisedText(source)
        if not source.isascii():
            result.apply(self._homoglyphs(source))
        for transducer in (
            _spelled_digit_edits,
            _bracketed_separator_edits,
            _spoken_email_edits,
            _spoken_ip_edits,
        ):
            result.apply(transducer(result.text))
        return result

    def _homoglyphs(self, text: str) -> Iterator[Edit]:
        for match in self._exotic.finditer(text):
            if match[0] in self._plain:
                yield *match.span(), self._plain[match[0]]


def _build_normalisation_map() -> dict[str, str]:
    replacements = {}
    for character in map(chr, range(0xA0, _LAST_CODE_POINT + 1)):
        if character.isdecimal():
            replacements[character] = str(int(character))
        elif unicodedata.decomposition(character).startswith(_DECOMPOSITION_TAGS):
            if (
                len(normalised := unicodedata.normalize("NFKC", character)) == 1
                and normalised.isascii()
            ):
                replacements[character] = normalised
    return (
        replacements
        | dict(map(tuple, _HOMOGLYPHS.split()))
        | dict.fromkeys(_INVISIBLE, "")
    )


def _spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits, e.g. "plus one five-five" to "+155"."""
    lowered = text.lower()
    if not any(word in lowered for word in _DIGIT_WORDS):
        return
    for match in _SPELLED_DIGIT.finditer(text):
        yield (
            (*match.span(1), str(_DIGIT_WORDS.index(match[1].lower())))
            if match[1]
            else (*match.span(), "+")
        )
        if match[2]:
            yield *match.span(2), ""


def _bracketed_separator_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert bracketed separators, e.g. "a [at] b(dot)org" to "a@b.org"."""
    last_end = 0
    for match in _BRACKETED_SEPARATOR.finditer(text):
        prefix = text[max(last_end, match.start() - 2) : match.start()]
        yield match.start() - len(prefix) + len(prefix.rstrip(" ")), (
            last_end := match.end()
        ), ("@" if match[1] else ".")


def _spoken_email_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert "a at b dot org" to "a@b.org". "at" is common in prose, so it needs a second signal."""
    last_end = 0
    for match in _SPOKEN_HOST.finditer(text):
        if match["at"] != "@" and not _COMMON_TLD_PATTERN.fullmatch(match["ending"]):
            continue
        mailbox = _SPOKEN_MAILBOX.search(
            text, max(last_end, match.start() - _MAILBOX_LOOKBACK_CHARS), match.start()
        )
        if mailbox and (
            "@" in match["at"]
            or " " in mailbox[0] + match["host"]
            or _MAILBOX_HINT.match(mailbox[0])
        ):
            yield from _separator_edits(text, mailbox.start(), last_end := match.end())


def _spoken_ip_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out IP addresses, e.g. "10 dot 0 dot 0 dot 1" to "10.0.0.1"."""
    if " . " in text or " dot " in text.lower():
        for match in _SPOKEN_IP.finditer(text):
            yield from _separator_edits(text, *match.span())


def _separator_edits(text: str, start: int, end: int) -> Iterator[Edit]:
    for match in _SPOKEN_SEPARATOR.finditer(text, start, end):
        if match[0] != "@":
            yield *match.span(), "@" if match[1] else "."
