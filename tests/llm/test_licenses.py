"""Licence scan on real licence texts and headers, with names of holders made up for the test."""

import textwrap

from wattrail.llm.licenses import full_texts, scan_licenses

APACHE = """Copyright 2021 Jane Example

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """frobnicate - made up for this test
Copyright (C) 2019  Jane Example

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
CODE = "\nimport os\n" + "\n".join(f"value_{i} = os.getenv('NAME_{i}')" for i in range(300))


def test_licence_files_and_headers(spark):
    files, want = [], {}
    for name, text in full_texts():
        body = "Copyright (c) 2020 Jane Example\n\n" + "\n".join(textwrap.wrap(text, 60))
        files += [(f"{name}/LICENSE", body), (f"{name}/src/a.py", CODE)]
        want |= {f"{name}/LICENSE": name, f"{name}/src/a.py": name}
    block = lambda text: "\n".join(f"# {line}".rstrip() for line in text.splitlines())
    for path, text, license in [
        ("x/apache.py", block(APACHE) + CODE, "Apache-2.0"), ("x/gpl.py", block(GPL) + CODE, "GPL-3.0-or-later"),
        ("x/gpl.c", "/*\n" + GPL + "\n*/" + CODE, "GPL-3.0-or-later"), ("x/gpl.txt", GPL + "\n" + CODE, "GPL-3.0-or-later"),
        ("x/spdx.py", "# SPDX-License-Identifier: MIT" + CODE, "MIT"), ("x/title.md", "MIT License" + CODE, "MIT"),
        ("x/line.txt", "Text.\nReleased under the MIT License.\nMore text.", "MIT"),
        ("x/none.txt", "A driving licence is needed to drive a car.", None), ("x/null.txt", None, None),
    ]:
        files.append((path, text))
        want[path] = license
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == want
    assert all(r["found_in"] == r["path"].split("/")[0] for r in found if r["path"].endswith("src/a.py"))
