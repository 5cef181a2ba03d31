import numpy as np
from pyspark.sql import functions as F

from hosplink.llm import licences


def test_notices_are_found_and_other_lines_left(spark):
    rng = np.random.default_rng(1)
    words = "the of and a version work file free under terms copy this use river stone light general public".split()
    filler = lambda n: " ".join(rng.choice(words, n))
    notices = {
        1: ("Licensed under the Apache License, Version 2.0.", "Apache"), 2: ("Released under the MIT License.", "MIT"),
        3: ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
        4: ("Licensed under CC BY-NC 4.0.", "CC BY-NC"), 5: ("distributed under the Mozilla Public License v. 2.0", "MPL"),
    }
    rows = [(k, f"{filler(20)}\n{t}\n{filler(9)}", None) for k, (t, _) in notices.items()]
    rows += [(10 + i, "\n".join(filler(int(rng.integers(1, 80))) for _ in range(4)), "x") for i in range(300)]
    rows += [(900, None, None), (901, "", None), (902, filler(5000) + " Licensed under the Apache License, Version 2.0. " + filler(3000), None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, line string")
    model = licences.fit(docs)
    got = {(r.doc_id, r.line, r.family) for r in licences.find_licences(docs, model).collect()}
    assert {(k, 1, f) for k, (_, f) in notices.items()} <= got
    assert (902, 0, "Apache") in got
    assert len(got) == len(notices) + 1
    plan = licences.find_licences(docs, model)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
    empty = docs.where(F.lit(False))
    assert licences.find_licences(empty, licences.fit(empty)).count() == 0


def test_short_wrapped_and_dual_notices_and_texts_without_a_name(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    notices = {
        1: ("# SPDX-License-Identifier: GPL-2.0", {(1, "GPL")}), 2: ("// SPDX-License-Identifier: MIT", {(1, "MIT")}),
        3: ("BSD-2-Clause", {(1, "BSD")}), 4: ("GNU GPL v3", {(1, "GPL")}), 5: ("Shared under CC BY-SA 3.0", {(1, "CC BY-SA")}),
        6: (mit, {(1, "MIT")}), 7: (bsd, {(1, "BSD")}),
        8: (" * under the terms of the GNU General\n * Public License as published", {(1, "GPL")}),
        9: ("Apache License, Version 2.0 or MIT License", {(1, "Apache"), (1, "MIT")}),
        10: ("Creative Commons Attribution-ShareAlike 4.0 International License", {(1, "CC BY-SA")}),
        11: ("GNU Lesser General Public License v2.1", {(1, "LGPL")}), 12: ("the GNU General\n\nPublic License", set()),
    }
    rng = np.random.default_rng(4)
    words = "the of and a version work file free under terms copy this use river stone light general public".split()
    filler = lambda n: " ".join(rng.choice(words, n))
    rows = [(k, f"{filler(20)}\n{t}\n{filler(30)}") for k, (t, _) in notices.items()]
    docs = spark.createDataFrame(rows + [(100 + i, filler(200)) for i in range(300)], "doc_id long, text string")
    got = {k: set() for k in notices}
    for r in licences.find_licences(docs, licences.fit(docs)).collect():
        got[r.doc_id].add((r.line, r.family))
    assert got == {k: want for k, (_, want) in notices.items()}
