"""Usual license notices by SPDX identifier, in their common wordings and versions."""

from __future__ import annotations

from itertools import product

#: Words of the shortest notice. Shorter license names count only after words that introduce them.
NOTICE_WORDS = 5

_VERBS = ["licensed", "released", "distributed", "available", "provided", "published"]
_LEADS = [f"{subject} is {verb} under{article}" for subject, verb, article in product(
    ["work", "software", "project", "code"], _VERBS, ["", " the", " a", " an"])] + ["under the terms of the"]


def _versions(names: list[str], version: str) -> list[str]:
    return [f"{name}{between}{version}" for name in names for between in (" ", " version ", " v", " v ")]


def _gnu(name: str, short: str, version: str) -> list[str]:
    """A GNU license by name, by abbreviation, and in the notice that its text recommends."""
    full = f"GNU {name} Public License"
    published = f"under the terms of the {full} as published by the Free Software Foundation"
    return [*_versions([full, short, f"GNU {short}"], version), f"{short}v{version}", f"GNU {short}v{version}",
            f"version {version} of the {full}", f"{published} version {version} of the License",
            f"{published} either version {version} of the License, or (at your option) any later version"]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
             "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"]}
    return {f"CC-{kind}-{version}": [
        f"CC {kind} {version}", *(" ".join(["Creative Commons Attribution", *words, version])
                                  for words in product(*(parts[p] for p in kind.split("-")[1:])))]
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}


#: Names of licenses, and notices that don't name theirs.
_NOTICES = {
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3"),
    "Apache-1.1": _versions(["Apache License", "Apache Software License"], "1.1"),
    "Apache-2.0": [*_versions(["Apache License", "Apache Software License", "Apache"], "2.0"), "Apache 2.0 License",
                   "Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the"
                   " License at"],
    "Artistic-2.0": _versions(["Artistic License"], "2.0"),
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met: Redistributions of source code must retain the"
                     " above copyright notice, this list of conditions and the following disclaimer. Redistributions in"
                     " binary form must reproduce the above copyright notice, this list of conditions and the following"
                     " disclaimer in the documentation and/or other materials provided with the distribution. This"
                     " software is provided by the copyright holders and contributors \"as is\" and any express or"
                     " implied warranties, including, but not limited to, the implied warranties of merchantability and"
                     " fitness for a particular purpose are disclaimed"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License",
                     "Modified BSD License", "Revised BSD License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met",
                     "nor the names of its contributors may be used to endorse or promote products derived from this"
                     " software without specific prior written permission"],
    "BSL-1.0": _versions(["Boost Software License"], "1.0"),
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    "CDDL-1.0": _versions(["Common Development and Distribution License", "CDDL"], "1.0"),
    "CDDL-1.1": _versions(["Common Development and Distribution License", "CDDL"], "1.1"),
    "EPL-1.0": _versions(["Eclipse Public License", "EPL"], "1.0"),
    "EPL-2.0": _versions(["Eclipse Public License", "EPL"], "2.0"),
    "EUPL-1.2": _versions(["European Union Public Licence", "EUPL"], "1.2"),
    "GPL-2.0": [*_gnu("General", "GPL", "2"),
                "either version 2 of the License, or (at your option) any later version"],
    "GPL-3.0": [*_gnu("General", "GPL", "3"),
                "This work is licensed under the GNU General Public License, version 3",
                "either version 3 of the License, or (at your option) any later version"],
    "ISC": ["ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL-2.0": ["GNU Library General Public License version 2",
                 "under the terms of the GNU Library General Public License as published by the Free Software"
                 " Foundation either version 2 of the License, or (at your option) any later version"],
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3"),
    "MIT": ["MIT License", "Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files"],
    "MPL-1.1": _versions(["Mozilla Public License", "MPL"], "1.1"),
    "MPL-2.0": [*_versions(["Mozilla Public License", "MPL"], "2.0"),
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "OFL-1.1": _versions(["SIL Open Font License"], "1.1"),
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["zlib License",
             "This software is provided 'as-is', without any express or implied warranty. In no event will the authors"
             " be held liable for any damages arising from the use of this software"],
} | _creative_commons()
_NOTICES["CC-BY-4.0"].append("This work is licensed under a Creative Commons Attribution 4.0 International License")
_NOTICES["CC-BY-NC-4.0"].append("Licensed under CC BY-NC 4.0")


def _words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def _introduced(notice: str) -> set[str]:
    """The notice, or if it is too short, the notice after all words that can introduce it."""
    words = _words(notice)
    missing = NOTICE_WORDS - len(words)
    if missing <= 0:
        return {" ".join(words)}
    return {" ".join(lead.split()[-missing:] + words) for lead in _LEADS if len(lead.split()) >= missing}


def _tags(name: str) -> set[str]:
    """Tags that name a license by its SPDX identifier; they count however short they are."""
    return {" ".join(_words(f"{lead} {name}")) for lead in ("SPDX-License-Identifier:", "Licensed under", "Licensed under the")}


#: Notices that documents carry, by SPDX identifier.
TEMPLATES = {name: sorted(_tags(name).union(*map(_introduced, notices))) for name, notices in _NOTICES.items()}
