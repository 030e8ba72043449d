"""Secrets are detected by pattern matching and by tracing literals to sensitive names. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs
from milepost.llm.assignments import lex_assignments, propagate_literals
from milepost.llm.secret_scan import find_secrets
from tests.llm.support import (
    collect_by_id,
    collect_and_check_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_texts_by_id,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

LITERALS = {
    'dbPassword = "Tr0ub!dor"': ["Tr0ub!dor"],
    "export DB_PASS=s3cr3t!x": ["s3cr3t!x"],
    '{"client_secret": "p@ss w0rd", "name": "Quiet R1ver"}': ["p@ss w0rd"],
    "service:\n  private-key: Zx9#kq22\n  port: 8080": ["Zx9#kq22"],
    "<password>Blu3#moon</password>": ["Blu3#moon"],
    'dsn = "Server=db;Uid=app;Pwd=Gr33n#tea;"': ["Gr33n#tea"],
    "https://host.example/login?user=jo&pwd=R3d!wine9": ["R3d!wine9"],
    'signing_key: str = "k#9Vw2!zz"\nauthToken := `t$7Hq!0pp`': [
        "k#9Vw2!zz",
        "t$7Hq!0pp",
    ],
    "config['passphrase'] => 'it\\'s L0cked'": ["it\\'s L0cked"],
    'a = "Wint3r!Lake"\nb = a\nself.password = b': ["Wint3r!Lake"],
    'head = "sk#A1"\ntail = "9z!Qx"\napi_key = head + tail + "Zz#3"': [
        "sk#A1",
        "9z!Qx",
        "Zz#3",
    ],
    'RAW="Fr0st!Pine"\nSECRET="${RAW}"': ["Fr0st!Pine"],
    'x = "0ld!Value9"\nx = "N3w!Value9"\nconnect(password=x)': ["N3w!Value9"],
    'private_key = """--BEGIN--\nZx9#kq\n22Lm"""': ["--BEGIN--\nZx9#kq\n22Lm"],
    "tls:\n  private_key: |-\n    Zx9#kq22\n\n    Lm+4/q\n  port: 8080": [
        "Zx9#kq22\n\n    Lm+4/q"
    ],
    "app.yaml: |\n  name: Quiet R1ver\n  password: >\n    Zx9#kq22Lm\n": ["Zx9#kq22Lm"],
    'password = ("Zx9#kq22Lm")': ["Zx9#kq22Lm"],
    'password = (\n    "Zx9#kq"\n    "22Lm!"\n)\nprint("N0t#this1")': [
        "Zx9#kq",
        "22Lm!",
    ],
    '{"password":\n    "Zx9#kq22Lm",\n "secret":\n  "N3sted#key": 1}': ["Zx9#kq22Lm"],
    'password = \\\n  "Zx9#kq22Lm"': ["Zx9#kq22Lm"],
    'var password string = "Zx9#kq22Lm"': ["Zx9#kq22Lm"],
    "const apiKey vault.Key = `Zx9#\nkq22Lm`": ["Zx9#\nkq22Lm"],
    'password: str="Zx9#kq22Lm"\ndef f(pwd: str | None = "Gr33n#tea"): pass': [
        "Zx9#kq22Lm",
        "Gr33n#tea",
    ],
    "db_pass: Zx9kq22Lm==": ["Zx9kq22Lm=="],
    "login --db-password=Zx9#kq22Lm": ["Zx9#kq22Lm"],
    f'{"very_long_" * 30}password = "Zx9#kq22Lm"': ["Zx9#kq22Lm"],
    'title = "Wint3r!Lake"\ntoken_url = "Wint3r!Lake"\nmax_tokens = 40960000': [],
    'password = os.environ["DB#Pass1"]\npwd = getpass()\npasswd = user_pw': [],
    'password = ""\npwd = "<your password>"\npwd = "change_me 1"\nif pwd == "Gu3ss!this": pass': [],
    "The secret: nobody knows. The key: Understanding.": [],
    'token = "abcDEF123456789"': [],
}


def reference_matches(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_job_reports_pattern_matches(spark, sample_root):
    texts = read_texts_by_id(sample_root)
    actual = collect_by_id(jobs.leaked_secrets(spark, sample_root))
    assert actual.keys() == texts.keys() and any(
        row["n_assign"] for row in actual.values()
    )
    for doc_id, text in texts.items():
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_matches(text)
        )
        assert tuple(actual[doc_id].values()) == (
            *map(serialized.count, RULES),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_detects_literals_assigned_to_sensitive_names(spark):
    actual = find_secrets(documents(spark, list(enumerate(LITERALS)))).collect()
    assert {
        r.text: [r.text[s.start : s.end] for s in r.secrets if s.kind == "literal"]
        for r in actual
    } == LITERALS


def test_finds_all_pattern_matches_in_edge_case_rows(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "ſecret",
        "AKIA",
        "ABCDEFG",
        "abcdef01",
        "é😀",
        " = ",
        *"=:\"' \n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)] + [
        f"{generate_text(50_000, 0)} token={'ab12' * 5}"
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    for row in collect_and_check_rows(find_secrets(documents(spark, rows)), rows):
        pattern_matches = [
            (s["start"], s["end"], s["kind"])
            for s in row["secrets"]
            if s["kind"] != "literal"
        ]
        assert pattern_matches == reference_matches(row["text"] or "")


@pytest.mark.parametrize("unit", ['s = s + s + "x"\n', "a=", "a:", 'a="', "a-", "<a"])
def test_long_repetitive_input_takes_linear_time(unit):
    assignments = lex_assignments(unit * 50_000)
    flows = propagate_literals(assignments, reversed(range(len(assignments))))
    assert sum(len(propagated) for _, propagated in flows) == sum(
        len(assignment.literals) for assignment in assignments
    )


@pytest.mark.parametrize(
    "unit",
    ["key=1 + ", """k="k='" + "' + '" + """, "k=(\n", "k: |\n x\n", "var a ", 'k="""'],
)
def test_literal_count_is_linear_for_chained_assignments(unit):
    repeats = 1_000_000 // len(unit)
    literals = [
        literal
        for assignment in lex_assignments(unit * repeats)
        for literal in assignment.literals
    ]
    assert (
        len(literals) <= 4 * repeats
        and sum(end - start for start, end, _ in literals) <= 2_000_000
    )


_FORMS = [
    "{} = {}",
    "{}={}",
    "{} := {}",
    "{}: str = {}",
    "var {} string = {}",
    "{} = (\n  {}\n)",
    "self.{} = {};",
]
_NAMES = st.sampled_from(["a", "b", "c", "password"])
_VALUES = st.lists(
    _NAMES | st.integers(0, 999).map(lambda n: f"'v#{n}'"), min_size=1, max_size=3
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from(_FORMS), _NAMES, _VALUES), max_size=8))
def test_literal_propagation_matches_program_execution(program):
    program, literals_by_name = [
        (_FORMS[0], name, [f"'{name}#'"]) for name in ("a", "b", "c", "password")
    ] + program, {}
    text = "\n".join(
        template.format(name, " + ".join(terms)) for template, name, terms in program
    )
    assignments = lex_assignments(text)
    assert [assignment.name for assignment in assignments] == [
        name for _, name, _ in program
    ]
    for index, (_, name, terms) in enumerate(program):
        literals_by_name[name] = set().union(
            *(literals_by_name.get(term, {term.strip("'")}) for term in terms)
        )
        [(_, propagated)] = propagate_literals(assignments, [index])
        assert {
            text[literal.start : literal.end] for literal, _ in propagated
        } == literals_by_name[name]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
