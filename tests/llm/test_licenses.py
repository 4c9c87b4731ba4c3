import re

from landfall.llm import licenses
from landfall.llm.licenses import LicenseScanner, Template


def labels(text):
    _, found = licenses.scanner().scan(text)
    return sorted({licenses.TEMPLATES[k].label for k, _, _ in found})


def test_mandatory_wording_must_match_and_marked_regions_may_differ():
    scanner = LicenseScanner((Template("x", "granted to [[the]] {{holder 2}} free of charge"),))
    assert scanner.scan("Granted to the ACME Corp, free of charge!")[1] == [(0, 0, 8)]
    assert scanner.scan("granted to free-of-charge")[1] == [(0, 0, 5)]
    assert scanner.scan("granted to one two three four free of charge")[1] == []
    assert scanner.scan("granted to ACME free of charges")[1] == []


def test_bundled_templates():
    assert labels("Released under the MIT License.") == ["mit", "mit-notice"]
    assert labels("licensed under the GNU General\nPublic License, version 3") == ["gpl", "gpl-3.0"]
    assert labels("Licensed under CC BY-NC 4.0.") == ["cc-by-nc-4.0"]
    assert labels("Copyright 2020 Some One. All rights reserved") == ["all-rights-reserved"]
    assert labels("a summit licensee") == []


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""


def test_whole_wordings_allow_no_changed_clause():
    assert labels(MIT) == ["mit-grant", "mit-text"]
    assert labels(MIT.replace("AUTHORS OR", "ACME") + " More.") == ["mit-grant", "mit-text"]
    assert labels(MIT.replace("without restriction,", "without restriction except for any commercial use,")) == ["mit-grant"]
    assert labels(MIT.replace("sublicense, ", "")) == ["mit-grant"]


def test_clauses_tell_the_bsd_licences_apart():
    template = {t.label: t.wording for t in licenses.TEMPLATES}
    plain = {k: re.sub(r"\[\[|\]\]|\{\{|\s*\d+\}\}", "", template[k]) for k in ("bsd-2-clause", "bsd-3-clause")}
    assert labels(plain["bsd-2-clause"]) == ["bsd", "bsd-2-clause"]
    assert labels(plain["bsd-3-clause"]) == ["bsd", "bsd-3-clause"]
    assert labels(plain["bsd-3-clause"].replace("specific prior", "")) == ["bsd"]


def test_apache_notice():
    notice = """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and
        limitations under the License."""
    assert labels(notice) == ["apache", "apache-2.0", "apache-2.0-notice"]
    assert labels(notice.replace("WITHOUT WARRANTIES", "WITH WARRANTIES")) == ["apache", "apache-2.0"]


def test_odd_rows(spark):
    long = "é " * 50_000 + "MIT License mit license"
    df = spark.createDataFrame([(1, long), (2, ""), (3, None), (3, None)], "doc_id int, text string") \
        .selectExpr("*", "0 AS licenses")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(df).collect()}
    assert found[1].n_words == 50_004
    assert [m.first_word for m in found[1].matches] == [50_000, 50_002]
    assert found[2].n_words == found[3].n_words == 0 and found[3].matches == []
    assert licenses.find_licenses(df.limit(0)).count() == 0
