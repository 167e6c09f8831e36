"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.brute_force import license_digest
from tests.llm.made_up import make_documents_df, make_text, collect_sorted
from trackspark.llm.license_texts import LICENSES, ALL_RIGHTS_RESERVED
from trackspark.llm.licenses import scan_licenses
from trackspark.llm.queries import document_licenses
from trackspark.sources.tables import create_small_table

MIT, BSD, APACHE = (
    LICENSES[name][2][0] for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_detects_licenses_regardless_of_formatting(spark):
    commented_mit = textwrap.indent(textwrap.fill(MIT, 37), " * ")
    bsd_variant = (
        BSD.replace("1.", "(a)")
        .replace("2.", "(b)")
        .replace("3.", "*")
        .replace("HOLDER OR", "OWNER OR")
    )
    expected = {
        f"The MIT Licence\n\nCopyright (c) 2020 Jo Doe\n{MIT}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        f"/*\n * © Acme\n{commented_mit}\n */": ("MIT", ["MIT"], "permissive"),
        MIT.upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace("\n", "\r\n"): ("MIT", ["MIT"], "permissive"),
        f"Copyright 1999 Acme. All rights reserved.\n{bsd_variant}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED[0]],
            "permissive",
        ),
        APACHE.replace("http:", "https:").replace(" and ", " & "): (
            "Apache-2.0",
            ["Apache-2.0"],
            "permissive",
        ),
        f"{APACHE}\n\nPictures:\nLicensed under CC BY-NC 4.0.": (
            None,
            ["Apache-2.0", "CC-BY-NC-4.0"],
            "restricted",
        ),
        f"{make_text(2, 50)}\n© 2021 Acme. All Rights Reserved": (
            None,
            [ALL_RIGHTS_RESERVED[0]],
            "proprietary",
        ),
        f"{'#' * 90} Copyright 2020 {'Jo Doe, ' * 500}\n{MIT}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        BSD.replace("the copyright holder nor", "Acme\nLtd. nor"): (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        f"{make_text(3, 20)}\n{BSD}\n{make_text(4, 20)}": (
            None,
            ["BSD-3-Clause"],
            "permissive",
        ),
        f"All rights reserved.\n{BSD.replace('must retain', 'may omit')}": (
            None,
            [ALL_RIGHTS_RESERVED[0]],
            None,
        ),
        MIT.replace("free of charge", "for a fee"): (None, [], None),
        "This is not licensed under the MIT License.": (None, [], None),
    }
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.licenses, row.category) for row in rows] == list(
        expected.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no folder of licence texts"
)
def test_detects_full_system_licenses_and_matches_reference_digests(spark):
    names = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GPL-2": "GPL-2.0",
    }
    names |= {"GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"} | {
        name: name for name in ("LGPL-2.1", "MPL-1.1", "MPL-2.0")
    }
    texts = {
        name: (SYSTEM_LICENSES / file).read_text(encoding="utf-8")
        for file, name in names.items()
    }
    old_address_gpl = re.sub(
        "51 Franklin St(reet)?, Fifth Floor",
        "59 Temple Place, Suite 330",
        texts["GPL-2.0"],
    )
    cases = [
        *texts.items(),
        ("GPL-2.0", old_address_gpl),
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0]),
    ]
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(text for _, text in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.text_digest) for row in rows] == [
        (name, license_digest(text)) for name, text in cases
    ]
    assert not {None, "proprietary"} & {row.category for row in rows}


def test_edge_case_rows_with_custom_catalogue(spark):
    entries = [
        ("B", "restricted", "Ask first."),
        ("A", "house", "ASK, first"),
        ("Blank", None, None),
    ]
    catalogue_df = create_small_table(
        spark, entries, "license string, category string, text string"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "ask first"),
        (3, "ask first"),
        (None, make_text(1, 100_000) + "\nAsk first!"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows, ["license", "digest"]), catalogue_df
    )
    assert collect_sorted(
        result_df.selectExpr(
            "doc_id", "text_digest IS NULL", "license", "licenses", "category"
        )
    ) == [
        (1, True, None, [], None),
        (2, True, None, [], None),
        (3, False, "A", ["A", "B"], "restricted"),
        (None, False, None, ["A", "B"], "restricted"),
    ]
    assert scan_licenses(make_documents_df(spark, []), catalogue_df).isEmpty()


def test_detects_all_sample_table_notices_without_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    notice_pattern = re.compile(
        r"^(.* under .*(License|CC BY).*|All rights reserved\.|SPDX.*)$", re.MULTILINE
    )
    result_df = document_licenses(spark, sample_dir)
    assert {row.doc_id: bool(row.licenses) for row in result_df.collect()} == {
        row.doc_id: bool(notice_pattern.search(row.text)) for row in docs
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not re.search("Python|Arrow", plan)
