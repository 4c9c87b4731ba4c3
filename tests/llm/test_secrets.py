import random
import re

from landfall.llm import secrets

# All credentials in this file are made up for the tests.
PLAIN = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
     lambda m: len(m.group(2)) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m.group()) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m.group()) >= 32),
)


def plain_search(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, enough) in enumerate(PLAIN)
             for m in pattern.finditer(text) if enough(m)]
    return [(k, a, b) for a, k, b in sorted(found)]


def test_scanner_equals_a_search_with_each_expression():
    rng = random.Random(7)
    parts = ["token", "=", "==", ":", " ", "'", '"', "secret", "API_KEY", "apikey", "é", "漢", "AKIA", "ABCDEFGH01234567",
             "0123456789abcdef", "deadbeef" * 3, "a", "?", "\n", "/x.y-", "PassWord"]
    scanner = secrets.scanner()
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in scanner.spans(text) if s[0] < 3] == plain_search(text), repr(text)


def test_other_rules_and_odd_rows(spark):
    texts = ["ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "", None, "é" * 100_000 + " token=abcdefgh1"]
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'old' AS secrets")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert found == {0: [("github", 0, 40)], 1: [("private_key", 0, 31)], 2: [], 3: [],
                     4: [("assign", 100_001, 100_016)]}
    assert secrets.find_secrets(df.limit(0)).count() == 0
