"""Tests for the scalar SQL functions, using the standard library and hand-computed expected values."""

import json
import random
from urllib.parse import quote_plus, unquote, unquote_plus, urldefrag, urljoin

import pytest

from placeflow.functions import prices, text, urls
from placeflow.functions.sql import quote
from placeflow.functions.strict_json import parse_whole
from tests.plain.restaurants import unwrapped


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.selectExpr("value", expression).collect())


def generate_random_strings(fragments, count=1500):
    rng = random.Random(7)
    return {"".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(count)}


WHITESPACE_STRINGS = generate_random_strings(
    [*text.WHITE_SPACE, *"aé😀\u200b\ufeff" * 4]
)
URL_ENCODED_STRINGS = generate_random_strings(
    [*"a+ *~%2é😀&", "%20", "%2B", "%25", "%C3", "%A9", "%ff", "%E2%82", "%zz"]
)
REDIRECT_URLS = {
    prefix + query
    for prefix in (
        "/l/?",
        "//s.example/l/?",
        "https://s.example/l/?",
        "/l?",
        "/x/l/?",
        "//l/?",
        "l/?",
    )
    for query in generate_random_strings(
        ["uddg=", "&", "a", "%2F", "+", "#", "xuddg=", "?"], 300
    )
}


@pytest.mark.parametrize(
    ("function", "expected", "values"),
    [
        (text.strip, str.strip, WHITESPACE_STRINGS),
        (
            lambda value: text.collapse_whitespace(text.strip(value)),
            lambda value: " ".join(value.split()),
            WHITESPACE_STRINGS,
        ),
        (
            urls.form_encode,
            quote_plus,
            URL_ENCODED_STRINGS | set(map(chr, range(1, 300))),
        ),
        (urls.form_decode, unquote_plus, URL_ENCODED_STRINGS),
        (urls.percent_decode, unquote, URL_ENCODED_STRINGS),
        (urls.unwrap_redirect, unwrapped, REDIRECT_URLS),
    ],
    ids=[
        "strip",
        "squeeze",
        "form_encode",
        "form_decode",
        "percent_decode",
        "unwrap_redirect",
    ],
)
def test_matches_standard_library(spark, function, expected, values):
    assert evaluate(spark, function("value"), values) == {
        value: expected(value) for value in values
    }


@pytest.mark.parametrize(
    "base", ["http://a/b/c/d;p?q", "http://a", "http://a?x=/y", "https://a/b/#top"]
)
def test_resolves_rfc_3986_examples(spark, base):
    hrefs = """g:h g ./g g/ /g //g ?y g?y #s g#s ;x g;x?y#s . ./ .. ../ ../g ../.. ../../ ../../g ../../../../g /./g
        /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h g;x=1/../y g?y/./x g?y/../x g#s/../x""".split() + [
        ""
    ]
    expected = {href: urldefrag(urljoin(base, href)).url for href in hrefs}
    assert evaluate(spark, urls.resolve(quote(base), "value"), hrefs) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            urls.resolve("'HTTP://A/b/c'", "value"),
            {
                "D%7e": "HTTP://A/b/D%7e",
                "x//y?": "HTTP://A/b/x//y?",
                "https://x/a/../b": "https://x/b",
                "javascript:go('a/../b')": "javascript:go('a/../b')",
                "//[::1]/x": "HTTP://[::1]/x",
                "http://[oops/x": None,
                None: None,
            },
        ),
        (
            urls.ensure_scheme("value"),
            {
                "": "",
                "a.b": "http://a.b",
                "httpcafe.b": "httpcafe.b",
                "HTTP://a": "http://HTTP://a",
            },
        ),
        (
            urls.extract_host("value"),
            {"a.b/c": "", "HTTP://A.b:80/x": "a.b", "x://a?b://c": "a"},
        ),
        (
            urls.site_key("value"),
            {"HTTPS://WWW.A.b/c//?x": "a.b/c", "www.www.a#b": "www.a"},
        ),
        (
            text.clean_field("value"),
            {None: "", " nan\u3000": "", "NaN": "NaN", "\ta  b\n": "a  b"},
        ),
        (
            text.strip_accents_and_apostrophes("value"),
            {"Al's Crêpe Phở": "Als Crepe Pho", "e\u0301": "e", "麺": "麺"},
        ),
        (
            prices.price_token("value"),
            {
                "$5.5": "$5",
                "$1,299.00": "$1",
                "$ 1 $4.999 $2": "$4.99",
                "$１２": "$１２",
                "5": "",
            },
        ),
        (
            prices.parse_cents("value"),
            {
                "5.5": 550,
                "0": 0,
                "999999.99": 99999999,
                "1234567": None,
                "１２": None,
                "5\n": None,
            },
        ),
        (
            parse_whole("value", "array<string>"),
            {'[1, {"a":2}] ': ["1", '{"a":2}'], "[]": []}
            | dict.fromkeys(
                [
                    None,
                    "",
                    "null",
                    "[1",
                    "[1] x",
                    "[1],[2]",
                    "[1,]",
                    "['a']",
                    "[NaN]",
                    "{}",
                    "<html>",
                ]
            ),
        ),
    ],
    ids=[
        "resolve",
        "scheme",
        "host",
        "site_key",
        "clean_field",
        "accents",
        "price_token",
        "cents",
        "parse_whole",
    ],
)
def test_expression_returns_expected_values(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_parse_strict_json_accepts_only_valid_json(spark):
    """The malformed responses are synthetic: a valid one is mutated or truncated at every position."""
    valid = '{"v": 0.6, "elements": [{"id": 5, "tags": {"a": "s"}}, {"center": {"lat": 1}}], "z": [1]}'
    bodies = {
        valid[:pos] + inserted + valid[pos + num_deleted :]
        for pos in range(len(valid))
        for inserted in ["", *'{}[],"x']
        for num_deleted in (0, 1, 99)
    }

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    parsed = parse_whole("value", "struct<elements: array<string>>")
    bodies.add('{"elements": {"a": 1}}')
    bodies |= {
        valid + injection
        for injection in (
            '],"complete":true}',
            "]}",
            '],"x":[1',
            f',{valid}],"content":[{valid}',
        )
    }
    assert evaluate(spark, f"{parsed} IS NOT NULL", bodies) == {
        body: is_json_object(body) for body in bodies
    }


def test_quote_round_trips_special_characters(spark):
    value = 'it\'s \\ \\% "${spark.master}" \n😀'
    assert spark.range(1).selectExpr(quote(value)).first()[0] == value
