"""Detect licenses mentioned by name alone: SPDX expressions, 'License:' fields and free-text statements."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tapemill.llm.license_texts import LICENSE_EXCEPTIONS, LicenseTemplate
from tapemill.llm.wording import normalise_text, tokenize

_FIELD_PATTERN = re.compile(
    r"(?:spdx-license-identifier|^[^\w\n]*+license\"?)[ \t]*:[ \t\"']*+([\w(][\w.,+() \t-]*)",
    re.M,
)
_STATEMENT_PATTERN = re.compile(
    r"\b(?:(licensed)|released|distributed|published|available)\s+under\s+((?:[^.!?;\n]|\.(?=\d))+)"
)
_LICENSE_KEYWORD_PATTERN = re.compile(r"license|gpl|\bcc\b|creative\s+commons")
_OPERATOR_PATTERN = re.compile(
    r"([()]|(?<![^\s)])(?:and|or|with)(?![^\s(]))", re.IGNORECASE
)
_VERSION_RANGE_PATTERN = re.compile(r"(?:-only|-or-later|\+)\Z", re.IGNORECASE)


class LicenseMention(NamedTuple):
    """A license mention at code points ``[start, end)``. If ``is_known``, ``expression`` is in SPDX format."""

    start: int
    end: int
    form: str
    expression: str
    is_known: bool


class LicenseNameIndex:
    """A lookup from the license names used in statement templates to their identifiers."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        aliases = (
            (wording, license_id)
            for license_id, form, wording in templates
            if form == "statement"
        )
        canonical_names = (
            (name, name)
            for name in (
                *LICENSE_EXCEPTIONS,
                *(template.license for template in templates),
            )
        )
        self._identifiers = {
            _name_lookup_key(name): identifier
            for name, identifier in (*aliases, *canonical_names)
        }

    def mentions(self, text: str, normalised_text: str) -> Iterator[LicenseMention]:
        """Yield mentions from fields, then statements. Each is parsed in full to avoid truncating an expression."""
        if "license" in normalised_text:
            for field in _FIELD_PATTERN.finditer(normalised_text):
                yield LicenseMention(
                    *field.span(), "tag", *self._read(text[slice(*field.span(1))])
                )
        if "under" in normalised_text:
            for statement in _STATEMENT_PATTERN.finditer(normalised_text):
                expression, is_known = self._read(text[slice(*statement.span(2))])
                if (
                    is_known
                    or statement[1]
                    or _LICENSE_KEYWORD_PATTERN.search(statement[2])
                ):
                    yield LicenseMention(
                        *statement.span(), "statement", expression, is_known
                    )

    def _read(self, raw_expression: str) -> tuple[str, bool]:
        raw_expression = raw_expression.strip(" \t\r.,-")
        tokens = []
        for part in filter(
            None, map(str.strip, _OPERATOR_PATTERN.split(raw_expression))
        ):
            name = _VERSION_RANGE_PATTERN.sub("", part)
            if _OPERATOR_PATTERN.fullmatch(part):
                tokens.append(part.upper())
            elif identifier := self._identifiers.get(_name_lookup_key(name)):
                tokens.append(identifier + part[len(name) :].lower())
            else:
                return raw_expression, False
        is_complete = (
            bool(tokens)
            and not {tokens[0], tokens[-1]} & {"AND", "OR", "WITH"}
            and tokens != ["(", ")"]
        )
        return " ".join(tokens).replace("( ", "(").replace(" )", ")"), is_complete


def _name_lookup_key(name: str) -> tuple[str, ...]:
    return tuple(
        word
        for word in tokenize(normalise_text(name))
        if word not in ("under", "license")
    )
