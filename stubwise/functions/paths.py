"""Column expressions over '/'-separated, repository-relative paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory names under which no library is looked for.
LIBRARY_EXCLUDED_DIRS = (".venv", "venv", "env", ".env", "site-packages")
# Directory names whose files are never scanned, for tests or stubs.
FILE_EXCLUDED_DIRS = ("build", "dist", "__pycache__", "venv", ".venv", "env", ".env")
# File names the test scan skips.
TEST_EXCLUDED_FILES = ("conftest.py", "setup.py", "setup.cfg", "requirements.txt",
                       "requirements.extra.txt", "README.md")
# File names the stub scan skips: the test scan's plus package markers.
SOURCE_EXCLUDED_FILES = TEST_EXCLUDED_FILES + ("__init__.py", "__main__.py")
# Whole-name shell globs both scans skip.
EXCLUDED_GLOBS = ("*.egg-info", "build", "dist", "__pycache__", "venv", ".venv", "env", ".env")


def basename(path: Column | str) -> Column:
    """Last component of a path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def components(path: Column | str) -> Column:
    """The path split into its components."""
    return F.split(F.col(path) if isinstance(path, str) else path, "/")


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob ('*', '?', '[...]', '[!...]') into a Java regex.

    The glob must match the whole name, case-sensitively, and '*' matches
    any run of characters, as with ``fnmatch.fnmatchcase`` on a basename.
    """
    out: list[str] = []
    i, n = 0, len(pattern)
    while i < n:
        c = pattern[i]
        i += 1
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = i
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append("\\[")
                continue
            body = pattern[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            chars = []
            k = 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    lo, hi = body[k], body[k + 2]
                    if lo <= hi:
                        chars.append(f"{_class_char(lo)}-{_class_char(hi)}")
                    k += 3
                else:
                    chars.append(_class_char(body[k]))
                    k += 1
            if not chars:
                out.append(".") if negate else out.append("(?!)")
            else:
                out.append("[" + ("^" if negate else "") + "".join(chars) + "]")
        else:
            out.append(_literal(c))
    return "(?s)^" + "".join(out) + "\\z"


def _literal(c: str) -> str:
    return "\\" + c if not c.isalnum() and c != "_" and ord(c) < 128 else c


def _class_char(c: str) -> str:
    return "\\" + c if c in "\\^-[]&" else c


def matches_any_glob(name: Column, globs: Iterable[str]) -> Column:
    """True when ``name`` matches one of the whole-name globs."""
    globs = list(globs)
    if not globs:
        return F.lit(False)
    combined = "|".join(f"(?:{glob_to_regex(g)})" for g in globs)
    return name.rlike(combined)


def has_component_in(path: Column, names: Iterable[str]) -> Column:
    """True when some '/'-separated component of ``path`` is in ``names``."""
    names = list(names)
    if not names:
        return F.lit(False)
    return F.arrays_overlap(components(path), F.array(*[F.lit(n) for n in names]))


def proper_prefixes(path: Column) -> Column:
    """Array of the proper ancestor prefixes of a path ('a', 'a/b' for 'a/b/c')."""
    parts = components(path)
    n = F.size(parts)
    return F.when(n > 1, F.transform(F.sequence(F.lit(1), n - 1),
                                     lambda k: F.array_join(F.slice(parts, 1, k), "/"))
                  ).otherwise(F.array().cast("array<string>"))
