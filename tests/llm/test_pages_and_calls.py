"""Page rendering and tool-call linking, on pages and chat records made up for the test."""

from __future__ import annotations

import json
import time

import pytest

from carelake.llm.html_text import Page, page_texts
from carelake.llm.tool_calls import canonical, linked_calls


@pytest.mark.parametrize("html,text", [
    ("<p>a<p>b <b>c</b>d", "a\n\nb cd"),
    ("<ul><li>x<li>y<ol><li>z</ol></ul>after", "- x\n- y\n  1. z\n\nafter"),
    ("<table><tr><td>1<td>22<tr><th>333<td>4</table>", "1    22\n333  4"),
    ("a<div style='color:red; display: none'>no<p>no</div><span hidden>no</span>b", "ab"),
    ("<head><title>no</title></head><script>if (a<b) '</p>'</script>x < y &lt;q&gt;", "x < y <q>"),
    ("<head><title>t</title><h1>Text</h1><p>More", "Text\n\nMore"), ("<html><head>\n<meta charset=x><style>p {}</style>\nText <b>on", "Text on"),
    ("<head><noscript>no<img alt=no></noscript><template><p>no</template><img alt=yes>", "yes"),
    ("<p class=a'b>x</p><p>it's</p>y<b>z</b>", "x\n\nit's\n\nyz"), ("<img alt=Bob's><img alt='a>b'><i title = \"c>d\">e</i>", "Bob'sa>be"),
    ("<table><tr><td>" + "w" * 60 + "<td>1<tr><td>x<td>2</table>", "w" * 60 + "  1\nx" + " " * 61 + "2"),
    ("<pre> k\n  l</pre>", " k\n  l"), ("one<br>two<!-- no -->", "one\ntwo"), ("", ""), ("<td>loose</td></p></x>", "loose"),
])
def test_layout(html, text):
    assert Page().render(html) == text


def test_deep_and_unclosed_markup():
    def took(n):
        start = time.process_time()
        assert Page().render("<div>" * n + "x") == "x"
        return time.process_time() - start

    assert took(80_000) < 12 * took(20_000)  # four times as long, not sixteen
    assert Page().render("<div>" * 20_000 + "x") == "x"
    assert Page().render("<script>never closed") == ""


def test_page_texts(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (2, None, None), (1, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted(r["text"] for r in page_texts(pages).collect()) == ["", "a", "a"]


def test_linked_calls(spark):
    tools = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer", "maximum": 9}, "of": {"type": "string"}}}}
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"x": 1}'), (1, 2, "b", "add", '{"of":"$a","x":2}'), (1, 3, "c", "add", '{"x":3,"of":"$b"}'),
        (1, 4, "d", "add", '{"x": true}'), (1, 5, "e", "sub", "{}"), (1, 6, "f", "add", "{x"), (2, 1, "p", "add", '{"x":1,"of":"$q"}'),
        (2, 2, "q", "add", '{"x":1,"of":"$p"}'), (2, 3, None, "add", '{"x":10}'), (1, 9, "a", "add", '{"x": 5}'),
        (3, 1, "l", "add", '{"x":1,"of":"$m"}'), (3, 2, "m", "add", '{"x":1,"of":"$n"}'), (3, 3, "n", "add", '{"x":1}')],
        "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 7, i, i * 2) for i in "abcdef"] + [(1, 8, "a", "later"), (2, 9, "z", "?"), (2, 4, "p", "p"), (2, 4, "q", "q"), (3, 5, "l", ""), (3, 5, "m", ""), (3, 5, "n", "")],
                                    "conv_id long, turn int, call_id string, content string")
    found = linked_calls(calls, results, tools).collect()
    # the identifier of call a comes again, without a result, and so does that call's result
    again = {(1, 8): "second result of a call", (1, 9): "no result"}
    assert {(r["conv_id"], r["turn"]): r["problem"] for r in found if (r["conv_id"], r["turn"]) in again} == again
    got = {(r["conv_id"], r["call_id"]): r for r in found if (r["conv_id"], r["turn"]) not in again}
    assert {k[1]: r["step"] for k, r in got.items() if k[0] != 2} == {**dict.fromkeys("abcdef", 0), "n": 0, "m": 1, "l": 2}
    assert {k[1]: r["problem"] for k, r in got.items()} == {
        "a": None, "b": None, "c": None, "d": "arguments.x is not of type integer", "e": "unknown tool", "f": "arguments are not JSON",
        "p": "calls wait for each other", "q": "calls wait for each other", **dict.fromkeys("lmn"), None: "arguments.x is out of range", "z": "result without a call"}
    record = json.loads(got[1, "c"]["record"])
    assert record == {"arguments": '{"of":"$b","x":3}', "id": "c", "name": "add", "result": "cc"}
    assert canonical(record) == got[1, "c"]["record"]
    assert linked_calls(calls.filter("false"), results.filter("false"), tools).count() == 0


def test_repeated_identifiers(spark):
    """Made-up chats that number their calls afresh, cut-off text, and a schema with several types."""
    tools = {"say": {"type": "object", "properties": {"x": {"type": ["string", "null"]}}}}
    calls = spark.createDataFrame(
        [(1, t, "call_0", "say", json.dumps({"x": v})) for t, v in ((1, "a"), (3, None), (5, 7), (7, "\ud83d"), (9, "$call_0"))]
        + [(2, 4, "k", "say", '{"x": "$k"}')], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 0, "call_0", "early"), (1, 2, "call_0", "r1"), (1, 4, "call_0", "r3"), (1, 4, "call_0", "r4"), (1, 8, "call_0", "r7"), (1, 9, "call_0", "r9")],
                                    "conv_id long, turn int, call_id string, content string")
    got = linked_calls(calls, results, tools).collect()
    assert sorted((r["turn"], json.loads(r["record"])["result"], r["problem"]) for r in got if r["conv_id"] == 1 and r["turn"] != 5) == [
        (0, "early", "result without a call"), (1, "r1", None), (3, "r3", None), (4, "r4", "second result of a call"), (7, "r7", None), (9, "r9", None)]
    assert {r["problem"] for r in got if r["turn"] == 5} == {"arguments.x is not of type string or null"}
    assert [r["problem"] for r in got if r["conv_id"] == 2] == ["calls wait for each other"]
    assert [json.loads(r["record"])["arguments"] for r in got if r["turn"] == 7] == ['{"x":"\\ud83d"}']
