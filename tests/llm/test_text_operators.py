import json
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import decontaminate, language, license_scan, packing, tool_calls, url_filter
from linkrank.llm.queries import tokenizer_file

PROSE = "The keeper of the old house walked slowly down to the harbour while rain fell on every roof and wall"


def test_packing_keeps_every_token(documents):
    texts = [None, "", "one word", " two  spaces\n\n and\ttabs ", "naïve Ünïcode 12345 don't", PROSE * 60] + [PROSE[: n % 97] for n in range(120)]
    rows = [*enumerate(texts), (3, texts[3])]
    packed = packing.pack_documents(documents(rows, clash="length ids offset piece"), tokenizer_file(), capacity=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        own = sorted((r["start"], r["ids"]) for r in packed if r["doc_id"] == i)[:: 2 if i == 3 else 1]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, part in own for x in part] == ids
        assert all(len(part) == 64 for _, part in own[1:])
    used = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 64 and len(used) <= 1.05 * sum(used.values()) / 64 + 1
    assert packing.pack_documents(documents(rows).limit(0), tokenizer_file()).count() == 0


def test_network_gradients_and_held_out_accuracy(spark, data_dir):
    rng = np.random.default_rng(0)
    network = language.Network.fresh(["a", "b"], 3, rng)
    windows, labels = rng.integers(1, 9, (4, 6)), np.array([0, 1, 1, 0])
    _, gradients = network.gradients(windows, labels)
    for w, g in zip(network.weights(), gradients):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, losses = w[at], []
        for step in (0.01, -0.01):
            w[at] = old + step
            losses.append(network.gradients(windows, labels)[0])
        w[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - g[at]) < 0.02 * abs(g[at]) + 1e-3

    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs.where(held_out), language.train_on(docs.where(~held_out))).where("lang is not null and lang_pred != 'und'")
    right = [r["lang"] == r["lang_pred"] for r in found.collect()]
    assert np.mean(right) > 0.9


def test_texts_without_language(documents):
    docs = documents([(1, None), (2, ""), (3, "12 !?"), (4, PROSE), (4, PROSE)], clash="lang_pred score")
    assert [r["doc_id"] for r in language.drop_undetermined(docs).collect()] == [4, 4]
    assert language.drop_undetermined(docs.limit(0)).count() == 0
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_benchmark_questions_with_other_values(spark, documents):
    item = "A farmer named Anna sells 12 eggs each morning and keeps 3 for breakfast, so how much does Anna earn after 12 days"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = [
        (1, f"{PROSE}. {item}? {PROSE}"),
        (2, item.replace("Anna", "Maria").replace("12", "40").replace(" 3 ", " 7 ")),
        (3, item.replace("Anna", "Maria", 1).replace("12", "40").replace(" 3 ", " 40 ")),  # nine words in a row are still the item's
        (4, PROSE), (5, None), (6, ""),
        (7, item.replace("Anna", "Maria").replace("12", "40").replace(" 3 ", " 40 ")),  # one value now fills two slots
    ]
    docs = documents(rows, clash="item_id words hash size at")
    found = {r["doc_id"]: (r["item_id"], r["changed"]) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {1: (1, False), 2: (1, True), 3: (1, False)}
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [4, 5, 6, 7]
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_copied_words_count_beside_conflicting_values(spark, documents):
    fruit, short = f"Tom buys 3 apples and 5 pears. {PROSE}", "Convert 12 km 300 m to yards"
    benchmark = spark.createDataFrame([(1, fruit), (2, short)], "item_id long, text string")
    docs = documents([(1, fruit.replace("3", "4").replace("5", "4")), (2, f"{PROSE[:20]}: {short}"), (3, short.replace("12", "15"))])
    found = {(r["doc_id"], r["item_id"], r["n_words"]) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert {(d, i) for d, i, _ in found} == {(1, 1), (2, 2)} and (2, 2, 7) in found
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [3]


def test_items_are_found_inside_sentences_and_over_line_breaks(spark, documents):
    short = "Anna sells 12 eggs every morning here"
    wrapped = "A farmer keeps 12 kg of corn for Anna and sells 30 kg to Tom in May so how much corn does Maria have left by June"
    benchmark = spark.createDataFrame([(1, short), (2, wrapped)], "item_id long, text string")
    lines = wrapped.replace("for Anna", "for\nAnna").replace("30 kg", "30\nkg").replace(" Maria", "\n  Maria").replace(" June", "\r\nJune")
    docs = documents([(1, f"we know that {short}"), (2, f"{PROSE}. {short}"), (3, lines), (4, f"{PROSE} {short.replace('eggs', 'pears')}")])
    found = {(r["doc_id"], r["item_id"], r["n_words"], r["changed"]) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(1, 1, 7, False), (2, 1, 7, False), (3, 2, len(wrapped.split()), False)}


def test_stock_phrases_with_other_values_drop_nothing(spark, documents):
    phrase = "She was born in Paris on 4 May"
    benchmark = spark.createDataFrame([(1, phrase), (2, f"{phrase} and {PROSE}")], "item_id long, text string")
    other = phrase.replace("Paris", "Madrid").replace("4 May", "7 June")
    docs = documents([(1, f"{other}. Her father built boats."), (2, f"Nobody knew her. {other}, far from here."), (3, f"{phrase}.")])
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [1, 2]
    assert {r["doc_id"] for r in decontaminate.contaminated(docs, benchmark).collect()} == {1, 2, 3}


def test_url_verdicts_reach_aliases(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block")], "host string, path string, verdict string")
    rows = [
        (1, "http://www.Example.org/es/a?x=1", None),
        (2, "http://mirror.net/a", '<link rel="canonical" href="https://example.org/es/a?x=1">'),
        (3, "http://mirror.net/b", '<link rel="canonical" href="https://example.org/es/b">'),
        (4, None, None), (5, "no address", ""), (6, "http://free.net", ""), (6, "http://free.net", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("component", F.lit(1)).withColumn("verdict", F.lit(1))
    redirects = spark.createDataFrame([("http://mirror.net/b", "http://good.org/b")], "src string, dst string")
    found = {(r["page_id"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, rules, redirects).collect()}
    assert found == {(1, "example.org/es/", "block"), (2, None, "block"), (3, None, "allow"), (4, None, "allow"), (5, None, "allow"), (6, None, "allow")}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_url_rules_fit_the_targets_themselves(spark):
    rules = spark.createDataFrame(
        [("x.com", "/de/", "block"), ("org", "/", "allow"), ("example.org", "/es/", "block"), ("www.y.com", "/", "block"), ("bad.com", "/", "block")],
        "host string, path string, verdict string",
    )
    targets = {
        1: "https://x.com/de/", 2: "https://example.org/es/", 3: "http://www.y.com/a", 4: "//x.com/de/b", 5: "../de/c?x=1#top",
        6: "http://b.net/y", 7: "mailto:x@bad.com", 8: "//x.com/fr/../de/d",
    }
    rows = [(i, f"http://x.com/fr/{i}" if i == 5 else f"http://m{i}.net/p", f'<link rel="canonical" href="{to}">') for i, to in targets.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    hops = [("http://b.net/y", "http://www.c.net/z/"), ("http://c.net/z", "http://bad.com/"), (None, "http://bad.com/"), ("no address", "http://bad.com/")]
    redirects = spark.createDataFrame(hops, "src string, dst string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, rules, redirects).collect()}
    assert found == {i: "allow" if i == 7 else "block" for i in targets}


def test_licenses_come_from_notices_and_folders(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", PROSE), ("a/y.txt", f"{PROSE}.\nLicensed under the Apache License, Version 2.0."),
        ("other/z.txt", PROSE), ("other/none.txt", None), (None, PROSE), ("a/b/c/x.txt", PROSE),
    ]
    files = spark.createDataFrame(rows, "path string, text string").withColumn("license", F.lit("own")).withColumn("word", F.lit("own"))
    found = {r["path"]: (r["license"], r["basis"], r["declared_in"]) for r in license_scan.scan_licenses(files, license_scan.notices(spark)).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "notice", "a/LICENSE"), "a/b/c/x.txt": ("MIT", "directory", "a/LICENSE"),
        "a/y.txt": ("Apache-2.0", "notice", "a/y.txt"), "other/z.txt": (None, None, None), "other/none.txt": (None, None, None),
    }


def test_reserved_rights_and_full_license_texts(spark):
    bsd, gpl = ((license_scan.TEXTS / f"{name}.txt").read_text() for name in ("BSD-3-Clause", "GPL-2.0"))
    head = "Copyright (c) 2020, The Harbour Authors.\nAll rights reserved.\n\n"
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/own.txt", f"{PROSE}.\nAll rights reserved."), ("a/x.txt", PROSE),
        ("b/LICENSE", head + bsd.replace("the copyright holder nor", "Harbour nor")), ("b/x.txt", PROSE), ("c/COPYING", gpl),
        ("d/code.py", "# " + (head + bsd).replace("\n", "\n# ") + "\nprint(1)"),
        ("e/LICENSE", head + (license_scan.TEXTS / "BSD-2-Clause.txt").read_text()),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r["path"]: r["license"] for r in license_scan.scan_licenses(files, license_scan.notices(spark)).collect()}
    assert found == {
        "a/LICENSE": "MIT", "a/own.txt": license_scan.RESERVED, "a/x.txt": "MIT", "b/LICENSE": "BSD-3-Clause", "b/x.txt": "BSD-3-Clause",
        "c/COPYING": "GPL-2.0", "d/code.py": "BSD-3-Clause", "e/LICENSE": "BSD-2-Clause",
    }


def test_short_license_notices_and_tags(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: (MIT OR GPL-2.0+)\nAll rights reserved.": "(MIT OR GPL-2.0+)",
        "Licensed under the MIT license.": "MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "Distributed under the terms of the Apache License 2.0.": "Apache-2.0", "Available under the BSD 2-Clause License.": "BSD-2-Clause",
        "Released under the GPLv3.": "GPL-3.0", "It is distributed under the GNU Lesser General Public License v3.0, like its parts.": "LGPL-3.0",
        "Licensed under the Harbour License.": None, "The table is available under the window.": None, "SPDX-License-Identifier:": None,
    }
    rows = [(f"{i}/x.txt", f"{PROSE}.\n{text}\n{PROSE}.") for i, text in enumerate(notices)] + [(f"other/{i}", f"{PROSE} {i}") for i in range(1000)]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r["path"]: r["license"] for r in license_scan.scan_licenses(files, license_scan.notices(spark)).collect()}
    assert {text: found[f"{i}/x.txt"] for i, text in enumerate(notices)} == notices
    assert {v for k, v in found.items() if k.startswith("other/")} == {None}


def test_licenses_of_an_empty_table_and_a_very_long_text(spark):
    files = spark.createDataFrame([("long.txt", f"{PROSE} " * 20_000 + "\nLicensed under the MIT license.")], "path string, text string")
    assert [r["license"] for r in license_scan.scan_licenses(files, license_scan.notices(spark)).collect()] == ["MIT"]
    assert license_scan.scan_licenses(files.limit(0), license_scan.notices(spark)).count() == 0


def test_tool_calls_are_ordered_and_checked(spark):
    # made up: one conversation whose second call needs the first one's result
    messages = spark.createDataFrame([(1, 0, "user", "Find it"), (1, 1, "assistant", None), (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "a", "open", '{"page": "$b"}'), (1, 1, "b", "search", '{"query": "it", "limit": 3}'), (1, 1, "c", "search", '{"limit": 3}'),
        (1, 1, "d", "open", '{"page": "$e"}'), (1, 1, "e", "open", '{"page": "$d"}'), (1, 1, "f", "search", "not JSON"), (1, 1, None, "open", "{}"),
    ], "conv_id long, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 1, i, "found") for i in "abcdef"] + [(1, 1, "z", "stray")], "conv_id long, turn int, call_id string, content string")
    schemas = spark.createDataFrame([
        ("search", '{"properties": {"query": {"type": "string"}, "limit": {"type": "integer"}}, "required": ["query"]}'),
        ("open", '{"properties": {"page": {"type": "string"}}}'),
    ], "tool string, schema string")
    rows = tool_calls.chat_messages(messages, calls, results, schemas).collect()
    asked = {r["call_id"]: (r["level"], r["problem"]) for r in rows if r["part"] == 1}
    circle = (None, "calls use each other's results")
    assert asked == {"a": (1, None), "b": (0, None), "c": (0, "missing argument query"), "d": circle, "e": circle, "f": (0, "arguments are not JSON")}
    assert len(rows) == 2 + 2 * 6
    assert '{"content":"Find it","role":"user"}' in {r["json"] for r in rows}


def test_identifiers_that_start_again_keep_every_call(spark):
    # made up: both turns name their call "call_0"; the third turn gives one name to two calls
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "call_0", "open", '{"page": "x"}'), (1, 1, "call_0", "open", '{"page": "x"}'), (1, 3, "call_0", "open", '{"page": "$call_0"}'),
        (1, 5, "call_0", "open", '{"page": "y"}'), (1, 5, "call_0", "open", '{"page": "z"}'), (1, None, "n", "open", '{"page": "x"}'),
    ], "conv_id long, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame(
        [(1, 2, "call_0", "first"), (1, 3, "call_0", "second"), (1, 5, "call_0", "y"), (1, 5, "call_0", "z"), (1, None, "n", "none")],
        "conv_id long, turn int, call_id string, content string",
    )
    schemas = spark.createDataFrame([("open", '{"properties": {"page": {"type": "string"}}}')], "tool string, schema string")
    rows = tool_calls.chat_messages(messages, calls, results, schemas).collect()
    unclear = "identifier names several calls"
    assert sorted(((r["turn"] or 0), r["problem"]) for r in rows if r["part"] == 1) == [(0, None), (1, None), (3, None), (5, unclear), (5, unclear)]
    said = sorted(((r["turn"] or 0), json.loads(r["json"])["content"]) for r in rows if r["part"] == 2)
    assert said == [(0, "none"), (1, "first"), (3, "second"), (5, "y"), (5, "z")]


def test_odd_schemas_and_arguments_are_reported_not_raised():
    def problem(arguments, schema, references=()):
        return tool_calls.checked_call("1", "t", arguments, schema, references)[1]

    several = '{"properties":{"a":{"type":["string","null"]}}}'
    assert problem('{"a":null}', several) is None and problem('{"a":"x"}', several) is None
    assert problem('{"a":1}', several) == "argument a is not of type ['string', 'null']"
    assert problem('{"b":1}', several) is None
    assert problem('{"b":1}', '{"additionalProperties":false}') == "unexpected argument b"
    assert problem('{"b":1}', '{"additionalProperties":{"type":"string"}}') == "argument b is not of type string"
    assert problem('{"a":1}', '{"properties":{"a":true}}') is None
    for broken in ("[]", "{", '{"properties":3}', '{"properties":{"a":7}}', '{"required":5}', '{"properties":{"a":{"type":{}}}}'):
        assert problem('{"a":1}', broken) == ("the tool's schema is broken")
    price = '{"properties":{"n":{"type":"integer"}}}'
    assert problem('{"n":"$100"}', price) == "argument n is not of type integer" and problem('{"n":"$100"}', price, ["100"]) is None


def test_text_that_only_looks_like_a_reference(spark):
    schemas = spark.createDataFrame([("buy", '{"properties":{"price":{"type":"string"}}}')], "tool string, schema string")
    rows = [("c", 1, "x", "buy", '{"price":"$100"}'), ("c", 1, "y", "buy", '{"price":"$x"}'), ("c", 1, "z", "buy", '{"price":"\\ud83d"}')]
    calls = spark.createDataFrame(rows, "conv_id string, turn int, call_id string, tool string, arguments string")
    answers = [("c", 1, i, "ok") for i in ("x", "y", "z", None)]
    results = spark.createDataFrame(answers, "conv_id string, turn int, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    found = tool_calls.chat_messages(messages, calls, results, schemas).collect()
    assert {(r["call_id"], r["level"], r["part"], r["problem"]) for r in found} == {(i, int(i == "y"), part, None) for i in "xyz" for part in (1, 2)}
    cut_off = next(r["json"] for r in found if r["call_id"] == "z" and r["part"] == 1)
    assert json.loads(json.loads(cut_off)["tool_calls"][0]["function"]["arguments"]) == {"price": "\ud83d"}
