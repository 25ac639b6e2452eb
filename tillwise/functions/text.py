"""Text expressions for names, addresses and markup."""

from __future__ import annotations

import re
import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def format_template(template: str, **fields: Column | str) -> Column:
    """Fill a ``str.format``-style template from columns. Return null if any field is null."""
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(F.lit(fields[field]))
    return F.concat(*parts)


def na_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def escape_html(text: Column) -> Column:
    """Escape HTML special characters and replace invalid XML characters with U+FFFD."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, _INVALID_XML_CHARS_PATTERN, "\ufffd")


def first_name(full_name: Column) -> Column:
    """Return the text before the first space, which is empty if the name starts with a space."""
    return F.substring_index(full_name, " ", 1)


def normalize_for_matching(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters so that manually entered values can be matched."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_casefold_exceptions() -> str:
    """Build ``char:folded`` pairs where case folding differs from lowercasing, e.g. U+00DF."""
    chars = map(chr, range(0x10000))
    return ",".join(f"{c}:{c.casefold()}" for c in chars if c.casefold() != c.lower())


def casefold(text: Column) -> Column:
    """Apply full Unicode case folding, like ``str.casefold``."""
    exception_map = F.str_to_map(F.lit(_build_casefold_exceptions()))
    folded_chars = F.transform(
        F.split(text, ""),
        lambda char: F.coalesce(F.try_element_at(exception_map, char), F.lower(char)),
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.array_join(folded_chars, ""))


def _placeholder_pattern(placeholder_domain: str) -> str:
    return rf"email\+([^\n]*?)@{re.escape(placeholder_domain)}"


def has_placeholder(address: Column, placeholder_domain: str) -> Column:
    """Check for a placeholder that ``redirect_address`` would replace. Return false for null."""
    return F.coalesce(
        address.rlike(_placeholder_pattern(placeholder_domain)), F.lit(False)
    )


def redirect_address(
    address: Column, test_address: str, placeholder_domain: str
) -> Column:
    """Replace every ``email+TAG@<placeholder_domain>`` with the test address, keeping the tag."""
    mailbox, _, domain = re.sub(r"[\\$]", r"\\\g<0>", test_address).rpartition("@")
    pattern = _placeholder_pattern(placeholder_domain)
    return F.regexp_replace(address, pattern, f"{mailbox}+$1@{domain}")
