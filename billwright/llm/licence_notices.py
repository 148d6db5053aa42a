"""Licence notice phrases and patterns used to train the licence classifier and confirm its predictions."""

# Common licence names and aliases, by family.
LICENCE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "EPL": ("the Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
    "proprietary": ("a proprietary license", "a commercial license"),
}

# Excerpts from licence texts and standard notices that do not name the licence.
LICENCE_CLAUSES = {
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

# Format strings for generating training notices from licence names and clauses.
NAME_FORMATS = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Released under {}.",
    "SPDX-License-Identifier: {}",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}.",
    "The text is available under {}; see the license for details.",
    "Copyright (c) the authors. All rights reserved. Licensed under {}.",
    "You may not use this file except in compliance with {}, a copy of the license is included.",
    "License: {}",
    "This library is made available under the conditions of {}.",
    "{}",
    "{} Version 3, 29 June 2007",
)
CLAUSE_FORMATS = (
    "{}.",
    "Copyright (c) the authors. {}.",
    "Notice: {}.",
    "{}. See the terms of use.",
)

# Training data for the unknown class: licences outside the known families, and non-notices with similar vocabulary.
OTHER_LICENCE_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the European Union Public Licence",
    "the Open Database License",
    "the SIL Open Font License, Version 1.1",
    "the zlib License",
    "the GNU Free Documentation License",
    "the Microsoft Public License",
    "a custom license",
    "the same terms",
)
NEGATIVE_EXAMPLES = (
    "The general public needs a license to fish in this lake",
    "She studied at MIT before she got her driving license",
    "The Apache helicopter was built under license",
    "The ISC",
    "Permission to build was granted by the council",
    "Copyright law protects the rights of authors",
    "Die Lizenz wird mit dem Copyright vergeben",
    "The redistribution of land is a matter of public policy",
    "The talks were confidential, and all seats were reserved",
)

# Licence names that are also common words, like the German "mit". Matched only in uppercase or next to "license".
HOMONYMS = ("mit",)

# A paragraph with one of these keywords is treated as a notice, even if it names no known licence.
KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|creative\s+commons"
    r"|\bcc[ -]?(?:by|0)|gpl|proprietary|(?:released|distributed|available)\s+under"
)

# Matches a negated licence mention ("not licensed under ...") up to the end of its clause.
NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n't|\bnever|\bno\s+longer)\s+(?:be(?:en)?\s+)?"
    r"(?:(?:licen[cs]ed|released|distributed|available)\s+under|covered\s+by|under)\s(?:(?!\bbut\b|\.\s)[^,;])*+"
)
# Matches the conjunction in a multi-licence expression, such as "MIT OR Apache-2.0".
CONJUNCTION_PATTERN = (
    r"\s(?:OR|AND)\s|(?<=[Ll]icen[cs]e|[A-Z]{3}|\.[0-9]),?\s+(?:or|and)\s"
)
# Matches any name of the form "<Name> License", whether or not its family is known.
GENERIC_NAME_PATTERN = (
    r"\b(?!(?i:this|the|a|any|of)\s)\p{Lu}[\p{L}-]*+\s+L(?i:icen[cs]e)\b"
)
# Matches "all rights reserved", which covers only the rights that no licence grants.
RIGHTS_RESERVED_PATTERN = r"(?i)all\s+rights\s+reserved"
