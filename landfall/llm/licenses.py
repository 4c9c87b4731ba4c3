"""Licences named or granted in texts, by templates whose mandatory wording must match exactly.

A template is the licence's wording with two kinds of marked regions:

- ``[[words]]`` may be left out;
- ``{{name n}}`` stands for up to n words of any kind, such as a holder's name.

All templates are compiled to one automaton over words, which reads each text
once; punctuation, white space and letter case don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.automata import Nfa, StartFinder, compiled, match_ends


@dataclass(frozen=True)
class Template:
    """``weight`` is how much a match says: 1 for a licence's whole wording or a grant that names it, less for parts.

    ``phrase`` marks a bare mention of a licence.
    """
    label: str
    wording: str
    phrase: bool = False
    weight: float = 1.0


_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files [[(the "Software")]], to deal in the Software without restriction"""
_MIT = _MIT_GRANT + """, including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
    copies or substantial portions of the Software.
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
    the warranties of merchantability, fitness for a particular purpose and {{noninfringement 2}}. In no event shall
    {{the authors or copyright holders 8}} be liable for any claim, damages or other liability, whether in an action
    of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
    dealings in the software."""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met"""
_BSD_CONDITIONS = _BSD_GRANT + """:
    [[1.]] Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    [[2.]] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """
    [[3.]] Neither the name of {{the holder 8}} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    This software is provided by {{the holders and contributors 8}} "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall {{the holder or contributors 8}} be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
    use of this software, even if advised of the possibility of such damage."""
_APACHE_GRANT = "licensed under the Apache License, Version 2.0"
_APACHE_NOTICE = _APACHE_GRANT + """ [[(the "License")]]; you may not use this {{file 2}} except in compliance with the
    License. You may obtain a copy of the License at [[http://]] [[https://]] www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
    on an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for
    the specific language governing permissions and limitations under the License."""

TEMPLATES = (
    Template("mit", "MIT License", phrase=True, weight=0.5),
    Template("apache", "Apache License", phrase=True, weight=0.5),
    Template("gpl", "General Public License", phrase=True, weight=0.5),
    Template("mit-text", _MIT),
    Template("mit-grant", _MIT_GRANT, weight=0.75),
    Template("mit-notice", "released under the [[terms of the]] MIT License"),
    Template("apache-2.0-notice", _APACHE_NOTICE),
    Template("apache-2.0", _APACHE_GRANT),
    Template("gpl-3.0", """
        licensed under the [[terms of the]] GNU General Public License, [[either]] version 3"""),
    Template("gpl-2.0", """
        licensed under the [[terms of the]] GNU General Public License, [[either]] version 2"""),
    Template("cc-by-nc-4.0", "licensed under [[the]] [[Creative Commons]] CC BY-NC 4.0"),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    Template("bsd", _BSD_GRANT, weight=0.75),
    Template("all-rights-reserved", "Copyright {{year and holder 12}} All rights reserved"),
    Template("spdx", "SPDX-License-Identifier"),
)

_MARKUP = re.compile(r"\[\[|\]\]|\{\{[^}]*?(\d+)\s*\}\}|[^\s\[\]{}]+")
# Words are runs of ASCII letters and digits and of all characters outside ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _parts(wording: str) -> list:
    """The wording as words, ``("optional", parts)`` and ``("any", most words)``."""
    levels: list[list] = [[]]
    for found in _MARKUP.finditer(wording):
        piece = found.group()
        if piece == "[[":
            levels.append([])
        elif piece == "]]":
            optional = levels.pop()
            levels[-1].append(("optional", optional))
        elif piece.startswith("{{"):
            levels[-1].append(("any", int(found.group(1))))
        else:
            levels[-1] += words(piece)
    if len(levels) != 1:
        raise ValueError(f"[[ without ]] in: {wording}")
    return levels[0]


class LicenseScanner:
    """All templates compiled together over the words that occur in them."""

    def __init__(self, templates: tuple[Template, ...] = TEMPLATES):
        self.templates = templates
        parts = [_parts(t.wording) for t in templates]
        self.symbols: dict[bytes, int] = {}
        for p in parts:
            self._learn(p)
        count = len(self.symbols) + 1  # 0 is any other word
        self.finder = StartFinder([partial(self._add, parts=p, backwards=True) for p in parts], count, merge=False)
        self.forward = [compiled(partial(self._add, parts=p), count, merge=False) for p in parts]

    def _learn(self, parts: Sequence) -> None:
        for part in parts:
            if isinstance(part, bytes):
                self.symbols.setdefault(part, len(self.symbols) + 1)
            elif part[0] == "optional":
                self._learn(part[1])

    def _add(self, nfa: Nfa, state: int, parts: Sequence, backwards: bool = False) -> int:
        for part in reversed(parts) if backwards else parts:
            after = nfa.state()
            if isinstance(part, bytes):
                nfa.move(state, [self.symbols[part]], after)
            elif part[0] == "optional":
                nfa.move(state, None, after)
                nfa.move(self._add(nfa, state, part[1], backwards), None, after)
            else:
                for _ in range(part[1]):
                    nfa.move(state, None, after)
                    following = nfa.state()
                    nfa.move(state, range(len(self.symbols) + 1), following)
                    state = following
                nfa.move(state, None, after)
            state = after
        return state

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, int]]]:
        """The number of words, and (template, first word, end) of every place where a template matches."""
        found = [self.symbols.get(w, 0) for w in words(text)]
        return len(found), sorted(
            (template, start, match_ends(self.forward[template], found, start)[-1])
            for template, starts in self.finder.starts(found).items() for start in starts)


@lru_cache(maxsize=4)
def scanner(templates: tuple[Template, ...] = TEMPLATES) -> LicenseScanner:
    """The compiled templates, built once per process."""
    return LicenseScanner(templates)


def find_licenses(df: DataFrame, text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES,
                  name: str = "licenses") -> DataFrame:
    """Add ``name``: a struct of ``n_words`` and ``matches`` (label, phrase, weight,
    first_word, end_word).

    Every place where a template's wording stands in the whole text is listed,
    by template and place; words count from 0 and ends are exclusive.  A null
    or empty text has no words and no matches.  A column ``name`` that exists
    is replaced.
    """
    match = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("weight", pa.float64()),
                       ("first_word", pa.int64()), ("end_word", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(match))])

    @F.arrow_udf("struct<n_words:long,matches:array<struct<"
                 "label:string,phrase:boolean,weight:double,first_word:long,end_word:long>>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            count, found = scanner(templates).scan(text.as_py())
            rows.append({"n_words": count, "matches": [
                {"label": templates[k].label, "phrase": templates[k].phrase, "weight": templates[k].weight,
                 "first_word": a, "end_word": b} for k, a, b in found]})
        return pa.array(rows, type=kind)

    return df.withColumn(name, scan(F.col(f"`{text_col}`")))
