"""Path expressions: file names, collection folders, URIs and shell-style patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder under which each first-level directory is one collection.
COLLECTION_ROOT = "/mnt/corpus/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def collection_of(path: Column | str, root: str = COLLECTION_ROOT) -> Column:
    """The path segment after ``root`` up to the next '/', or null outside ``root``."""
    p = _col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    return F.when(p.startswith(root), F.substring_index(rest, "/", 1))


def uri_to_path(uri: Column | str) -> Column:
    """Strip a 'file://' prefix and percent-decode the rest as UTF-8.

    url_decode follows form encoding, where '+' means a blank, so a literal '+' is protected
    before decoding.
    """
    u = _col(uri)
    stripped = F.when(u.startswith("file://"), F.substring(u, 8, 1 << 30)).otherwise(u)
    return F.try_url_decode(F.replace(stripped, F.lit("+"), F.lit("%2B")))


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a shell-style pattern over one file name (case-sensitive).

    '*' matches any run of characters, '?' one character, and '[...]' a class ('[!...]'
    negates it). The pattern never crosses '/', since it is applied to file names only.
    """
    out = ["^"]
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        i += 1
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and pattern[j] in "!^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append(re.escape("["))
            else:
                body = pattern[i:j].replace("\\", "\\\\")
                if body and body[0] in "!^":
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j + 1
        else:
            out.append(re.escape(ch))
    out.append(r"\z")
    return "".join(out)
