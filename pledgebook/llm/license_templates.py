"""Text templates for detecting common licenses. A license may have several templates."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Many licensed files also say "All rights reserved", so this applies only if nothing else matches.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The published texts of short licenses and the standard notices of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_APACHE_NOTICE_TAIL = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifiers, and the names and versions that notices use for them.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_COMMONS_LICENSES = (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
)


def get_standard_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs, with each license's most complete text first."""
    texts = list(_iter_license_texts())
    id_texts = [(license_id, f"{license_id} License") for license_id in dict(texts)]
    return [*texts, *id_texts, (RIGHTS_RESERVED, "All rights reserved.")]


def create_standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``get_standard_license_texts()`` as a DataFrame of ``license`` and ``text``."""
    rows = (
        F.struct(F.lit(license_id).alias("license"), F.lit(text).alias("text"))
        for license_id, text in get_standard_license_texts()
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*rows)))


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from files named ``<license>.txt``, such as those in the SPDX License List."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", _MIT
    yield "ISC", _ISC
    yield "BSD-2-Clause", _BSD.format(third_clause="")
    yield "BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
    yield "Apache-2.0", f"{_APACHE_GRANT} {_APACHE_NOTICE_TAIL}"
    yield "Apache-2.0", _APACHE_GRANT
    yield "MPL-2.0", _MOZILLA
    yield "MPL-2.0", "Mozilla Public License Version 2.0"
    yield "MPL-1.1", "Mozilla Public License Version 1.1"
    yield "Unlicense", _UNLICENSE
    yield "CC0-1.0", "CC0 1.0 Universal"
    for license_id, name, version in _GNU_LICENSES:
        yield license_id, _GNU_GRANT.format(name=name, version=version)
        yield license_id, f"{name}, version {version}"
    for license_id, name in _COMMONS_LICENSES:
        yield license_id, f"Creative Commons {name} 4.0 International License"
