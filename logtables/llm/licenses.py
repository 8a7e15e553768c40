"""Recognising licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright lines and British or American
spelling do not matter: texts are normalised, hashed, and joined with the
digests of known licences. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table

#: Known one-line notices, by SPDX identifier.
LICENSE_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Whole licence texts, one file for each SPDX identifier.
TEXT_FOLDER = Path(__file__).parent / "license_texts"

#: Titles that short licences carry or leave out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense"],
}
#: Instructions for authors follow this line; copies often leave them out.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Addresses of the Free Software Foundation that copies of its licences give.
ADDRESS = r"(51 Franklin|59 Temple|675 Mass)[^<>]{0,60}?\d{5}(-\d{4})?,?\s+USA|<https?://fsf\.org/>"
ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
    "<https://fsf.org/>",
]

#: Up to so many digests (a few megabytes) are sent to every task; more are joined by a shuffle.
FEW_LICENSES = 20_000

#: Spellings that licence texts use side by side, and the one each is read as.
SPELLINGS = [("licence", "license"), ("organisation", "organization"), ("authorisation", "authorization"), ("https", "http")]


#: A line that names the owner and the year, whatever else it says.
OWNER_LINE = r"(?im)^[^\w\n]*+(copyright\b|\(c\)|©)[^\w\n]*+(\(c\)|©|c\b)?[^\w\n]*+(\d{4}|year|yyyy)\b.*+$"


def canonical(text: Column) -> Column:
    """A text in lower case without copyright lines, with single spaces for punctuation and line breaks."""
    owned = F.when(F.lower(text).rlike("copyright|\\(c\\)|©"), F.regexp_replace(text, OWNER_LINE, "")).otherwise(text)
    plain = F.trim(F.regexp_replace(F.lower(owned), r"[^\p{L}\p{N}]++", " "))
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return plain


def digest(text: Column) -> Column:
    """SHA-256 of a canonical text; empty for null, which no known licence equals."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def find_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Licences that a document consists of or states on a line of its own.

    ``licenses`` holds known (license, text) rows. Returns (doc_id, license,
    whole_text, n_lines): whether the entire text is the licence, and how many
    lines are. Null and empty texts have none.
    """
    known = licenses.select(digest(F.col("text")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    if known.count() <= FEW_LICENSES:
        known = F.broadcast(known)
    entire = documents.select("doc_id", F.lit(True).alias("entire"), F.col("text").alias("unit"))
    lines = documents.select("doc_id", F.lit(False).alias("entire"), F.explode(F.split("text", "\n")).alias("unit"))
    units = entire.unionAll(lines).select("doc_id", "entire", digest(F.col("unit")).alias("digest"))
    return units.join(known, "digest").groupBy("doc_id", "license").agg(
        F.max("entire").alias("whole_text"), F.count(F.when(~F.col("entire"), 1)).alias("n_lines")
    )


def common_forms(license_id: str, text: str) -> set[str]:
    """The forms in which a whole licence text is usually copied."""
    forms = {text, text.replace("COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS")}
    if TERMS_END in text:
        terms = text[: text.index(TERMS_END)]
        forms |= {terms, terms + TERMS_END}
    forms |= {re.sub(ADDRESS, address, form) for form in forms for address in ADDRESSES}
    forms |= {f"All rights reserved.\n{form}" for form in forms if license_id in TITLES}
    return forms | {f"{title}\n{form}" for form in forms for title in TITLES.get(license_id, [])}


def whole_texts() -> dict[str, str]:
    """Known whole licence texts by SPDX identifier."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXT_FOLDER.glob("*.txt"))}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of all known notices and whole texts."""
    whole = [(name, form) for name, text in whole_texts().items() for form in sorted(common_forms(name, text))]
    return spark.createDataFrame(LICENSE_TEXTS + whole, "license string, text string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document: doc_id, license, whole_text and n_lines."""
    return find_licenses(corpus_table(spark, tables_dir, "documents"), known_licenses(spark))
