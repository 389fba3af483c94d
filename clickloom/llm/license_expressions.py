"""Parse and evaluate SPDX license expressions, such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """The conditions a license places on reuse, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    COPYLEFT = 4
    RESTRICTED = 5
    UNKNOWN = 6


# License families grouped by terms. A family's label is the lowercased SPDX identifier without its version.
LICENSE_FAMILIES = {
    LicenseTerms.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense wtfpl",
    LicenseTerms.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ms-pl ncsa odc-by postgresql psf python x11 zlib",
    LicenseTerms.WEAK_COPYLEFT: "cddl epl lgpl mpl ms-rl ofl",
    LicenseTerms.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    LicenseTerms.RESTRICTED: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd elastic proprietary reserved sspl",
}
TERMS_BY_LABEL = {
    label: terms
    for terms, labels in LICENSE_FAMILIES.items()
    for label in labels.split()
}
UNKNOWN_LABEL = "unknown"
# License exceptions that limit copyleft to the work itself.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(r"[ \t]*+([()]|[a-z0-9]++(?:[-.:][a-z0-9]++)*+\+?)")
VERSION_PATTERN = re.compile(r"(?:-v?[0-9].*|\+)\Z")


class ExpressionResult(NamedTuple):
    """The license families in an expression and the least restrictive terms a user can choose."""

    labels: list[str]
    terms: LicenseTerms


def tokenize_expression(text: str) -> list[str]:
    """Return the lowercased tokens of the license expression at the start of ``text``.

    Stops at the end of the line, at an invalid character such as a comment terminator, or where prose follows an operand.
    """
    tokens, lowercased, pos = [], text.lower(), 0
    while match := TOKEN_PATTERN.match(lowercased, pos):
        follows_operand = tokens and tokens[-1] not in ("(", *PRECEDENCE)
        if follows_operand and match[1] not in (")", *PRECEDENCE):
            break
        tokens.append(match[1])
        pos = match.end()
    return tokens


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert tokens to postfix order with the shunting-yard algorithm (WITH > AND > OR). Raises if malformed."""
    operator_stack, expects_operand = [], True
    for token in tokens:
        if expects_operand == (token == ")" or token in PRECEDENCE):
            raise ValueError(f"misplaced {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            expects_operand = False
            yield token
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(token, 0)
            ):
                yield operator_stack.pop()
            if expects_operand := token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("a bracket closes that was never opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression breaks off")
    yield from reversed(operator_stack)


def evaluate(tokens: Iterable[str]) -> ExpressionResult:
    """Evaluate an expression: OR takes the less restrictive operand, AND the stricter, and WITH may weaken copyleft.

    Identifiers outside the known families have unknown terms. Raises ``ValueError`` if the expression is malformed.
    """
    labels: set[str] = set()
    # An identifier stays a string until an operator determines whether it is a license or an exception.
    stack: list[str | LicenseTerms] = []

    def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        family = VERSION_PATTERN.sub("", operand)
        labels.add(family if family in TERMS_BY_LABEL else UNKNOWN_LABEL)
        return TERMS_BY_LABEL.get(family, LicenseTerms.UNKNOWN)

    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "and" else min)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            weakens_copyleft = resolve_terms(
                left
            ) == LicenseTerms.COPYLEFT and right.startswith(LINKING_EXCEPTIONS)
            stack.append(
                LicenseTerms.WEAK_COPYLEFT if weakens_copyleft else resolve_terms(left)
            )
        else:
            raise ValueError("WITH takes one licence and one exception")
    terms = resolve_terms(stack.pop())
    return ExpressionResult(sorted(labels), terms)
