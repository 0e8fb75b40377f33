"""Finding licence texts by the digest of their canonical form.

A text and each of its lines are brought to one form: lower case, words only,
copyright lines left out, spellings that licence guidelines treat as equal made
equal. The form's SHA-256 is joined with the digests of known licences, so a
match means the whole text (or the whole line) is that licence. Long licences
are read from the files in ``license_texts``, one per SPDX identifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.words import text_chunks

# Spellings that mean the same in a licence.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "analogue": "analog", "authorisation": "authorization", "authorised": "authorized", "favour": "favor",
    "fulfil": "fulfill", "non-infringement": "noninfringement",
    "organisation": "organization", "per cent": "percent", "recognise": "recognize", "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

# Known licence texts and one-line notices, by SPDX identifier.
KNOWN_LICENSES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
# Addresses that the Free Software Foundation has had in its licences.
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>")
BSD_TITLES = ("", "BSD License", "BSD {n}-Clause License", "The BSD {n}-Clause License", "The {n}-Clause BSD License",
              'BSD {n}-Clause "{name}" License')
BSD_NAMES = {"2": 'Simplified', "3": 'New" or "Revised'}
# Who disclaims, who isn't liable and whose name isn't to be used.
BSD_PARTIES = (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "the copyright holder"),
               ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER", "the copyright holder"),
               ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS", "the copyright holder"),
               ("REGENTS", "REGENTS", "the University"))


def full_texts() -> list[tuple[str, str]]:
    """Whole licences in the forms in which they are usually copied, by SPDX identifier."""
    found = []
    for file in sorted(files("agora.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        if name.startswith("BSD-"):
            found += [(name, form) for form in _bsd_forms(text, name[4])]
            continue
        # Advice on how to apply the licence follows its terms and is often left out.
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for form in dict.fromkeys((text, terms + end, terms)):
            found += [(name, f) for f in dict.fromkeys([form, *(_ADDRESS.sub(a, form) for a in ADDRESSES)])]
    return found


def _bsd_forms(text: str, clauses: str) -> list[str]:
    forms = []
    for title, reserved, numbered, (disclaiming, liable, named) in product(
            BSD_TITLES, ("", "All rights reserved."), (True, False), BSD_PARTIES):
        form = (text.replace("COPYRIGHT HOLDERS AND", f"{disclaiming} AND").replace("COPYRIGHT HOLDER OR", f"{liable} OR")
                .replace("the copyright holder nor", f"{named} nor"))
        form = form if numbered else re.sub(r"(?m)^\d\. ", "* ", form)
        forms.append("\n".join((title.format(n=clauses, name=BSD_NAMES[clauses]), reserved, form)))
    return forms


_WORD = re.compile(r"[^\W_]+")
# Licences' own sentences that have such a word after "copyright" or "(c)" at the start of a line.
_AFTER_COPYRIGHT = frozenset(
    "also and are disclaimer doctrines holder holders if interest law license like line notice notices of on or owner "
    "ownership patent permission resulting statement those treaty".split())
_AFTER_COPYRIGHT_THE = frozenset(("software", "library", "program"))
_AFTER_C = frozenset(("representations", "the", "under", "you"))
_ONE_WORD = {k: v for k, v in EQUIVALENT_SPELLINGS.items() if k.isalpha()}
_MORE_WORDS = [(f" {k.replace('-', ' ')} ", f" {v} ") for k, v in EQUIVALENT_SPELLINGS.items() if not k.isalpha()]


def _is_copyright_line(line: str, words: list[str]) -> bool:
    """Whether a lower-case line names a copyright holder."""
    following = words[1] if len(words) > 1 else ""
    if words[0] == "copyright":
        return following not in _AFTER_COPYRIGHT and not (
            following == "the" and not _AFTER_COPYRIGHT_THE.isdisjoint(words[2:3]))
    before, _, after = line.partition(words[0])
    return "©" in before or (words[0] == "c" and before.endswith("(") and after.startswith(")")
                             and following not in _AFTER_C)


def _standard(words: str) -> str:
    """Words with spellings of several words made equal."""
    padded = f" {words} "
    for spelling, standard in _MORE_WORDS:
        padded = padded.replace(spelling, standard)
    return padded[1:-1]


def canonical_lines(text: str | None) -> list[str]:
    """The words of each line in their standard spelling, without empty and copyright lines."""
    lines = []
    for line in (text or "").lower().splitlines():
        words = _WORD.findall(line)
        if words and not _is_copyright_line(line, words):
            lines.append(" ".join([_ONE_WORD.get(w, w) for w in words]))
    return lines


def _digest(form: str) -> bytes:
    return sha256(_standard(form).encode("utf-8", "replace")).digest()


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license`` and ``digest`` of the known texts, one row per digest."""
    found: dict[bytes, str] = {}
    for name, text in licenses or [*KNOWN_LICENSES, *full_texts()]:
        if lines := canonical_lines(text):
            digest = _digest(" ".join(lines))
            found[digest] = min(name, found.get(digest, name))
    return spark.createDataFrame([(n, bytearray(d)) for d, n in found.items()], "license string, digest binary")


def license_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it.

    ``whole_text`` tells that the entire text is the licence, ``notices``
    counts the lines that are. Null and empty texts match nothing. Rows
    repeated under one id count together. Documents without a match have no row.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            rows, found, whole, times = [], [], [], []
            for row, text in enumerate(texts):
                lines = canonical_lines(text)
                counted = Counter(lines)
                if lines:
                    found.append(_digest(" ".join(lines)))
                found += map(_digest, counted)
                whole += [True] * bool(lines) + [False] * len(counted)
                times += [0] * bool(lines) + list(counted.values())
                rows += [row] * (len(counted) + bool(lines))
            ids = batch.column(batch.schema.get_field_index("id")).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found, pa.binary()), pa.array(whole, pa.bool_()), pa.array(times, pa.int64())],
                ["id", "digest", "whole", "times"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    id_type = source.schema["id"].dataType.simpleString()
    # The known licences are as many as the package or the caller lists, whatever the size of the corpus.
    return (source.mapInArrow(digests, f"id {id_type}, digest binary, whole boolean, times long")
            .join(F.broadcast(known), "digest").groupBy("id", "license")
            .agg(F.max("whole").alias("whole_text"), F.sum("times").alias("notices"))
            .withColumnRenamed("id", id_col))
