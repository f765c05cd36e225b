import textwrap

from martlet.llm import licenses


def test_finds_rewritten_copies_and_nothing_else(spark):
    known = licenses.known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT" and len(r.text) > 200)
    # made-up documents: a licence with another holder and spelling, notices among prose, near misses
    rows = [
        (1, "Copyright (c) 2019 A. Nobody\nAll rights reserved.\n\n" + mit.upper().replace(",", " ;")),
        (2, "Some prose.\n  ** released under the MIT Licence **\nMore prose."),
        (2, "Some prose.\n  ** released under the MIT Licence **\nMore prose."),
        (3, "Licensed under the Apache License, Version 2.0."),
        (4, "She said it was released under the MIT License in 1999, perhaps."),
        (5, ""),
        (None, None),
        (6, "word " * 50_000 + "\nLicensed under CC BY-NC 4.0"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as license_id", "2 as line_no")
    found = sorted(tuple(r) for r in licenses.scan_licenses(docs, known).fillna(-1, ["line_no"]).collect())
    assert found == [
        (1, "MIT", True, -1), (2, "MIT", False, 1), (2, "MIT", False, 1), (3, "Apache-2.0", True, -1), (6, "CC-BY-NC-4.0", False, 1),
    ]
    assert licenses.scan_licenses(docs.limit(0), known).count() == 0


def test_known_texts_have_distinct_digests_per_licence(spark):
    known = licenses.known_licenses(spark)
    assert licenses.license_digests(known).count() == known.count()


def test_finds_whole_licence_files(spark):
    known = licenses.known_licenses(spark)
    texts = [(r.license_id, r.text) for r in known.collect()]
    full = {i: t for i, t in texts if len(t) > 5000}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0"} <= set(full)
    mit = next(t for i, t in texts if i == "MIT" and len(t) > 200)
    # made-up files: the usual MIT file, and a licence with other line breaks
    rows = [(1, f"MIT License\n\nCopyright (c) 2020 A. Nobody\n\n{mit}\n"), (2, full["MPL-2.0"].replace("\n\n", "\n\n\n"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).where("whole_document")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == [(1, "MIT"), (2, "MPL-2.0")]


def test_line_breaks_and_hyphens_inside_a_notice(spark):
    # made-up copies of one notice
    notice = "This is free and unencumbered software released into the public{}domain."
    docs = spark.createDataFrame([(i, notice.format(x)) for i, x in enumerate([" ", "\n", "-", "  "])], "doc_id long, text string")
    assert licenses.scan_licenses(docs, licenses.known_licenses(spark)).where("whole_document").count() == 4


def test_finds_licences_inside_other_texts(spark):
    known = licenses.known_licenses(spark)
    texts = [(r.license_id, r.text) for r in known.collect()]
    mit = next(t for i, t in texts if i == "MIT" and len(t) > 200)
    gpl = max((t for i, t in texts if i == "GPL-3.0"), key=len)
    rewrapped = "\n\n".join(p if "(C)" in p else textwrap.fill(p, 50) for p in gpl.split("\n\n"))
    comment = "\n".join(f" * {line}" for line in mit.split("\n"))
    # made-up files: terms behind a copyright statement, a licence in a source file and amid prose, other line breaks, a licence cut short
    rows = [
        (1, "Copyright 2019 A. Nobody. Licensed under the Apache License, Version 2.0."),
        (2, f"#!/bin/sh\n/*\n * Copyright (c) 2020 A. Nobody\n{comment}\n */\nint main;\n"),
        (3, f"The terms are: {mit} That is all.\n\nreleased under the MIT License\n"),
        (4, rewrapped),
        (5, " ".join(mit.split()[:-1])),
        (6, f"{mit}\n{mit}"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).fillna(-1, ["line_no"])
    second = mit.count("\n") + 1
    assert sorted((r.doc_id, r.license_id, r.line_no) for r in found.collect()) == [
        (1, "Apache-2.0", -1), (2, "MIT", 3), (3, "MIT", 0), (3, "MIT", 2 + mit.count("\n")), (4, "GPL-3.0", -1), (6, "MIT", 0), (6, "MIT", second),
    ]
