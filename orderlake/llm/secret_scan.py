"""Find credentials in texts, also those whose parts only mean something together.

Some secrets show by their form: an assignment to a telling name, an access key
id, a long hexadecimal string.  Others are weak candidates: a long mixed string
may be a secret or a file name, a user name or an address is harmless alone.
Weak candidates are reported only where complementary parts stand in one scope,
a paragraph: a secret with an identifier, and an endpoint with both.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Patterns that are secrets by themselves, with the least length of the measured group.
STRONG = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)"), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Weak candidates: user names and client ids, long strings of mixed characters, addresses of services.
WEAK = (
    ("identifier", re.compile(r"""(?ai:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?"""
                              r"[A-Za-z0-9@+/_.-]{3,}")),
    ("key", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                       r"[A-Za-z0-9+/_-]{20,}={0,2}")),
    ("endpoint", re.compile(r"(?a:\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+)")),
)
KINDS = tuple(kind for kind, *_ in STRONG) + tuple(kind for kind, _ in WEAK)
#: What each kind contributes to a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "key": "secret",
         "endpoint": "endpoint"}
#: Roles that must stand in the same scope for a weak candidate of a role to count.
NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Strong and weak spans of a text as (start, end, number of the kind)."""
    strong = [(*m.span(), KINDS.index(kind)) for kind, pattern, group, least in STRONG
              for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    weak = [(*m.span(), KINDS.index(kind)) for kind, pattern in WEAK for m in pattern.finditer(text)]
    return strong, weak


def linked(text: str, strong: list[tuple[int, int, int]], weak: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak spans that complementary parts in their scope confirm.

    An interval join: each span falls into the scope that its start lies in,
    and spans meet by scope, not pair by pair.  A weak identifier or key that
    overlaps a strong span is the same secret and is left out.  An endpoint
    stays: an address with a secret in it is still where the secret is used.
    """
    if not weak:
        return []
    ends = np.array([m.start() for m in _SCOPE_END.finditer(text)])
    covered = sorted(strong)
    starts, reach = [s for s, _, _ in covered], np.maximum.accumulate([e for _, e, _ in covered] or [0])
    before = np.searchsorted(starts, [e for _, e, _ in weak])  # strong spans that begin before the weak one ends
    weak = [w for w, n in zip(weak, before) if KINDS[w[2]] == "endpoint" or n == 0 or reach[n - 1] <= w[0]]
    spans = strong + weak
    scopes = np.searchsorted(ends, [s for s, _, _ in spans])
    roles: dict[int, set[str]] = {}
    for scope, (_, _, kind) in zip(scopes, spans):
        roles.setdefault(int(scope), set()).add(ROLES[KINDS[kind]])
    return [w for w, scope in zip(weak, scopes[len(strong):])
            if roles[int(scope)].issuperset(NEEDS[ROLES[KINDS[w[2]]]])]


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, by start and then by kind, joined with commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: counts of the strong kinds, their digest, and all spans.

    Positions are code points, ends exclusive.  ``secrets`` is a struct of
    ``n_assign``, ``n_access``, ``n_hex``, ``n_linked`` (weak candidates that
    count), ``base_sha256`` (of the strong spans as written in ``spans``) and
    ``spans``.  A null text is empty.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            strong, weak = candidates(text)
            more = linked(text, strong, weak)
            counts = [sum(kind == k for _, _, kind in strong) for k in range(len(STRONG))]
            rows.append((*counts, len(more), hashlib.sha256(written(strong).encode()).hexdigest(), written(strong + more)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"])

    return docs.withColumn("secrets", scan(F.coalesce(F.col(text_col), F.lit(""))))
