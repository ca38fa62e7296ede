"""Secrets under very many layers, and the plain ones against a search written out by hand.

All credentials here are made up for the tests.
"""

import re
from urllib.parse import quote

import pytest

from lakeshift.llm.secret_scan import KINDS, find_secrets


@pytest.mark.parametrize("text", [
    "%" + "25" * 500_000 + "41",
    "\\" + "u005c" * 200_000 + "u0041",
    "\\" + "x5c" * 300_000 + "x41",
    "%5Cu0025" + "5Cu0025" * 300,
])
def test_escapes_of_escapes_come_to_an_end(text):
    found = find_secrets(text + " password=hunter22")
    assert ("assign", len(text) + 1, len(text) + 18, 0) in found


def test_secret_under_many_escapes():
    secret = "token=%68unter22"
    for _ in range(40):
        secret = quote(secret)
    assert ("assign", 0, len(secret)) in {f[:3] for f in find_secrets(secret)}


def plain_secrets(text):
    """Every kind searched from left to right, one place after another."""
    found = []
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")
    value = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-")
    i = 0
    while i < len(text):
        name = next((n for n in names if text[i : i + len(n)].lower() == n and text[i : i + len(n)].isascii()), None)
        if name:
            j = i + len(name)
            j += text[j : j + 1] in ('"', "'") and text[j : j + 1] != ""
            while text[j : j + 1] == " ":
                j += 1
            if text[j : j + 1] in (":", "="):
                j += 1
                while text[j : j + 1] == " ":
                    j += 1
                j += text[j : j + 1] in ('"', "'") and text[j : j + 1] != ""
                end = j
                while end < len(text) and text[end] in value:
                    end += 1
                if end > j:
                    if end - j >= 6:
                        found.append((i, "assign", end))
                    i = end
                    continue
        i += 1
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, a, b) for a, kind, b in sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))]


def test_plain_secrets_of_documents(spark, data_dir):
    odd = ["PassWord' = \"abc", "tokentoken: abcdef", "api_key=apikey=123456", "secret  :  'x.y/z=-'", "token=:token==a12345",
           "AKIAAKIA" + "Z9" * 6, "AKIA" + "a" * 30, "ſecret=abcdef", "password=é password=abcdeé", "f" * 23 + "g" + "0" * 24]
    texts = odd + [r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()]
    for text in texts:
        assert [f[:3] for f in find_secrets(text) if f[3] == 0] == plain_secrets(text)
