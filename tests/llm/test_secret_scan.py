"""Tests for secret scanning. All credentials are fake."""

import time
from unittest.mock import Mock

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.secret_scan import find_secrets, name_weight, find_secret_spans
from shelfwatch.llm.spans import redact
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents, generate_text

SECRET_ASSIGNMENT_CASES = {
    'DB_PASS = "k9#Lm2$vQz"': ["k9#Lm2$vQz"],
    '{"user": "a1b2c3d4", "privateKey": "Zx81!kkP0s"}': ["Zx81!kkP0s"],
    "db:\n  pwd: Tr0ub4dor3x\n  host: db1.internal": ["Tr0ub4dor3x"],
    "export AWS_SECRET_ACCESS_KEY=wJa1rXUtn/K7MDENG": ["wJa1rXUtn/K7MDENG"],
    'signing_key: str = "q8Zr!0pLx2"': ["q8Zr!0pLx2"],
    "'passphrase' => 'N7w!eR4t9z'": ["N7w!eR4t9z"],
    'os.environ["API_KEY"] = "ab12CD34ef56"': ["ab12CD34ef56"],
    'client.setPassword("Hu7$nter22")': ["Hu7$nter22"],
    "define('AUTH_KEY', 'p0Q!z81LmN');": ["p0Q!z81LmN"],
    "run --verbose --db-password S3cr3t!xyz --port 5432": ["S3cr3t!xyz"],
    '#define MASTER_KEY "00xA9!bQ71"': ["00xA9!bQ71"],
    "<password>Xy7!pq22Lz</password>": ["Xy7!pq22Lz"],
    'dsn = "Server=db;Uid=sa;Pwd=Gh7!kk29Qa;"': ["Gh7!kk29Qa"],
    'a = "k9#Lm2$vQz"\nb = a\nsecret = b': ["k9#Lm2$vQz"],
    'head = "k9#L"\ntail = "m2$vQz"\ntoken = head + tail + "77"': [
        "k9#L",
        "m2$vQz",
        "77",
    ],
    "X=k9Lm2vQz81\nPASSWORD=${X}": ["k9Lm2vQz81"],
    'x = "old#Value91"\nx = "new#Value92"\npwd = f"{x}"': ["new#Value92"],
    'signing_key = """\n  -- a b --\n  MIIEow1BAAKCAQEA7x\n  q9Lm2vQz81Zx0PkkN7wR\n"""': [
        "-- a b --",
        "MIIEow1BAAKCAQEA7x",
        "q9Lm2vQz81Zx0PkkN7wR",
    ],
    "tls:\r\n  private_key: |-\r\n    MIIEow1BAAK\r\n\r\n    q9Lm2vQz81\r\n  port: 8443": [
        "MIIEow1BAAK",
        "q9Lm2vQz81",
    ],
    "app.ini: |\n  host = db1\n  pwd = Tr0ub4dor3x": ["Tr0ub4dor3x"],
    "env:\n- name: DB_PWD\n  value: Tr0ub4dor3x\n- name: HOST\n  value: Db1x99Qz": [
        "Tr0ub4dor3x"
    ],
    '<add key="Smtp2Passphrase" value="N7w!eR4t9z"/>': ["N7w!eR4t9z"],
    "<name>store.access.key</name>\n<value>Zx81kkP0sQ</value>": ["Zx81kkP0sQ"],
    "DB=postgres://app:Gh7!kk29Qa@db.example.org/shop": ["Gh7!kk29Qa"],
    'X=k9Lm2vQz81\nDB="amqp://app:${X}@queue.example.org"': ["k9Lm2vQz81"],
    'user, password = "B0b!x_77Qa", "k9#Lm2$vQz"': ["k9#Lm2$vQz"],
    'const [pwd, host] = ["k9#Lm2$vQz", "Db1!x99Qz"]': ["k9#Lm2$vQz"],
    'connect(\n  host, pwd="k9#Lm2$vQz", user="B0b!x_77Qa")': ["k9#Lm2$vQz"],
    'password = cfg.get("x") or "k9#Lm2$vQz"': ["k9#Lm2$vQz"],
    "token = env['T'] ?? 'k9#Lm2$vQz'": ["k9#Lm2$vQz"],
    'password = (\n  "k9#L"\n  "m2$v"\n  + "Qz81"\n)': ["k9#L", "m2$v", "Qz81"],
    'curl -H "Authorization: Bearer eyJh7bGc.k9Lm2vQz81"': ["eyJh7bGc.k9Lm2vQz81"],
}
NON_SECRET_TEXTS = [
    'greeting = "k9#Lm2$vQz"',
    'password_file = "/etc/app/Pw_2.txt"',
    'primary_key = "Order_Id_2024"',
    'pwd = "<your password>"',
    "pwd = read_from_vault(path)",
    'pwd = os.environ["DB_PASS_2"]',
    'if pwd == "k9#Lm2$vQz":',
    'bypass = "k9#Lm2$vQz"; monkey = "k9#Lm2$vQz"',
    "The key: perseverance.",
    'user, password = "B0b!x_77Qa", ask()',
    "Authorization: Bearer ${TOKEN}",
    '<add key="Db2ConnectionTimeout" value="Ab3000xQ91"/>',
    "name: DB_PWD\nis a setting with a\nvalue: Db1x99Qz",
    "postgres://user:password@localhost and http://example.org:8080/a@b",
    "token: |\n  Ask the team for one, and keep it safe.",
    'pwd = later\nlater = "k9#Lm2$vQz"',
]
ADVERSARIAL_FRAGMENTS = [
    *("a", "key=", 'key="', "x=x+x\n", 'k="a=b"+', "key=a(", "-", "("),
    *(" a: |\n", 'a="""', "a=://b:", "key=a value=", "\"a='\"'"),
    *(
        'key <a href=\\"/p\\" class=\\"x\\">y</a>',
        "a,",
        "a,b=(\n",
        'k=("a=b"\n',
        "k=a[",
        "k=a or ",
    ),
]
FRAGMENTS = [
    *"\"' :=\nſ",
    "TOKEN",
    "api_key",
    "ecret",
    "s",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
]


def literals(text, spans):
    return [text[start:end] for kind, start, end in spans if kind == "literal"]


def test_detects_literals_assigned_to_sensitive_names(spark):
    texts = [
        f"é𝔸 {generate_text(20, 1)}\n{code}\n{generate_text(20, 2)}"
        for code in SECRET_ASSIGNMENT_CASES
    ]
    spans_per_doc = column(find_secrets(make_documents(spark, texts)), "spans")
    assert list(map(literals, texts, spans_per_doc)) == list(
        SECRET_ASSIGNMENT_CASES.values()
    )


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_ignores_non_secret_literals(text):
    assert find_secret_spans(text) == []


@for_all(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_rule_spans_match_reference_regexes(text):
    rule_spans = [span for span in find_secret_spans(text) if span[0] != "literal"]
    assert rule_spans == brute_force.secret_spans(text)


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_runs_in_linear_time(unit):
    start = time.process_time()
    find_secret_spans(unit * 30_000)
    assert time.process_time() - start < 3


def test_name_weight_is_computed_once_per_name(monkeypatch):
    name_weight_spy = Mock(wraps=name_weight)
    monkeypatch.setattr("shelfwatch.llm.secret_scan.name_weight", name_weight_spy)
    text = 'host = "Db1!x99Qz"\npwd = "k9#Lm2$vQz"\n' * 50
    assert literals(text, find_secret_spans(text)) == ["k9#Lm2$vQz"] * 50
    assert name_weight_spy.call_count == 2


def test_score_threshold_is_inclusive():
    text = 'salt = "k9#Lm2$vQz81!xW0pR"'
    assert literals(text, find_secret_spans(text, name_weight("salt"))) == [
        "k9#Lm2$vQz81!xW0pR"
    ]
    assert find_secret_spans(text, name_weight("salt") + 0.01) == []


def test_redaction_handles_edge_case_rows_and_empty_input(spark):
    long_text = f"{generate_text(50_000, 3)} token = '{'a1' * 20}' end"
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, long_text]).withColumn(
        "spans", F.lit(1)
    )
    redacted_df = find_secrets(docs).withColumn(
        "text", redact(F.col("text"), F.col("spans"))
    )
    assert column(redacted_df, "text") == [
        *EDGE_CASE_TEXTS,
        f"{generate_text(50_000, 3)} [ASSIGN]' end",
    ]
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_dataset_findings_match_reference_regexes(spark, dataset, given):
    rows = queries.secret_findings(spark, dataset).collect()
    assert len(rows) == len(given) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.secret_spans(given[row.doc_id]["text"])
        kinds = [kind for kind, *_ in spans]
        assert list(row[1:4]) == [
            kinds.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert row.spans == brute_force.format_spans(spans)
        assert row.base_sha256 == brute_force.sha256(row.spans)
