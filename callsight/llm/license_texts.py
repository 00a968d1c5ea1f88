"""Wording of licenses and license notices, as templates.

``[...]`` may be missing. ``{a|b}`` stands for one of the wordings it lists, and
``{30}`` for up to 30 words of any kind, such as a name. All other words have to
be there, in this order. Case, punctuation and line breaks don't matter.
"""

_AS_IS = """software is provided [by {15}] "as is" and any express or implied warranties
including but not limited to the implied warranties of merchantability and fitness for a particular purpose
are disclaimed. In no event shall {15} be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether in contract,
strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software,
even if advised of the possibility of such damage."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: [{1|a}] Redistributions of source code must retain the above copyright notice
[immediately at the beginning of the file, without modification], this list of conditions and the following
disclaimer. [{2|b}] Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_ENDORSEMENT = """[{3|c}] Neither the name of {15} nor the names of {its|their|the} contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [including the next paragraph] shall be
        included in all copies or substantial portions of the Software. [The Software is provided "as is", without
        warranty of any kind, express or implied, including but not limited to the warranties of merchantability,
        fitness for a particular purpose and noninfringement. In no event shall {15} be liable for any claim, damages
        or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection
        with the Software or the use or other dealings in the Software.]""",
    "isc": """Permission to use, copy, modify, {and|and/or} distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-2-clause": f"{_BSD} This {_AS_IS}",
    "bsd-3-clause": f"{_BSD} {_NO_ENDORSEMENT} This {_AS_IS}",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "apache-2.0": """Apache License Version {2.0|2} [(the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at {10} Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.]""",
    "mpl-2.0": """subject to the terms of the Mozilla Public License, {version|v} 2.0""",
    "gpl-2.0": """GNU General Public License [GPL] [as published by the Free Software Foundation;] [either] {version|v} 2
        [.0] [of the License] [only] [or (at your option) any later version]""",
    "gpl-3.0": """GNU General Public License [GPL] [as published by the Free Software Foundation,] [either] {version|v} 3
        [.0] [of the License] [only] [or (at your option) any later version]""",
    "lgpl-2.1": """GNU Lesser General Public License [LGPL] [as published by the Free Software Foundation;] [either]
        {version|v} 2.1 [of the License] [only] [or (at your option) any later version]""",
    "lgpl-3.0": """GNU Lesser General Public License [LGPL] [as published by the Free Software Foundation;] [either]
        {version|v} 3 [.0] [of the License] [only] [or (at your option) any later version]""",
    "agpl-3.0": """GNU Affero General Public License [AGPL] [as published by the Free Software Foundation,] [either]
        {version|v} 3 [.0] [of the License] [only] [or (at your option) any later version]""",
    "all-rights-reserved": "All rights reserved",
} | {
    # Creative Commons: short name and full name of every combination of terms.
    f"cc-{short}-{version}": f"{{CC {short}|Creative Commons {name}}} [License] [{{version|v}}] {version} "
                             "[{International|Unported|Generic}] [License]"
    for short, name in {
        "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
        "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
        "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items()
    for version in ("2.0", "3.0", "4.0")
}
