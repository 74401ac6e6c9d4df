"""Per-text operators against plain Python on the same documents."""

import hashlib
import itertools
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from tidepool.llm import bpe, licenses, secret_scan

SPACE = " \t\n\x0b\f\r"


def words(text):
    return [w for w in re.split(f"[{SPACE}]+", text or "") if w]


@pytest.mark.parametrize("text", [
    "Authorization: Bearer {0}\nAuthorization: Bearer {0}\n",
    "{0} # credential",
    "credential {0} " + "and so on " * 17 + "{0} credential",
    "the credential auth={0} is the same credential as {0}",
])
def test_copied_secrets_and_words_after_them(text):
    key = "Zk3vQ9xLw7RtYp2NsHd8FgJb5"  # invented for this test
    text = text.format(key)
    spans = secret_scan.secret_scanner()(text)
    assert [k for _, _, k in spans] == ["novel"] * text.count(key)
    assert key not in secret_scan.masked(text, spans, "[secret]")


def test_license_notices_across_lines_and_apart(spark):
    scattered = " some more text ".join("redistribution and use in source binary forms with or without modification are permitted".split())
    notices = {
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided": ["bsd"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["mpl-2.0"],
        "Licensed under the terms of the\nApache License, Version 2.0": ["apache", "apache-2.0"],
        "Licensed under the Apache License, Version 1.0": ["apache"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-SA 4.0.": ["cc-by", "cc-by-sa"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Released under the BSD License": [],
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\nGeneral Public License": ["lgpl"],
        "the terms of the GNU Affero General Public License as published": ["agpl"],
        "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License": ["gpl"],
        "The contents of this file are subject to the terms of the Common Development and Distribution License. "
        "You may not use this file except in compliance with the License.": ["cddl"],
        "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software": ["boost"],
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software": ["mit"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        scattered: [],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(bpe.word_tokenizer())


@pytest.mark.parametrize("alphabet", ["aaab", "thereandinging", "ab'st!?1", "éeß̧́ñ中🙂😀'", "<|endoftext|>ab", "한x \x1c"])
def test_joined_halves_equal_the_whole(tokenizer, alphabet):
    pick = random.Random(alphabet)
    for size in (6, 12, 24):
        encoder = bpe.TreeEncoder(tokenizer, size)
        for _ in range(150):
            text = "".join(pick.choice(alphabet) for _ in range(pick.randrange(1, 260)))
            assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
