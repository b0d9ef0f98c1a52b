"""Licence notice templates and the synthetic training examples generated from them."""

from random import Random

UNKNOWN = "unknown"

# Names and standard notice excerpts for each licence family.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": (
        "CC BY",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": (
        "CC0 1.0",
        "Public Domain Dedication",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ),
}
# Generic sentences that wrap a licence name and carry no information about its family.
SENTENCE_TEMPLATES = (
    "{}.",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}, version 3.",
    "The text is available under the {} 4.0 International License.",
    "Copyright 2020 by the authors. {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This program is free software: you can redistribute it and/or modify it under the {}.",
)
# Hard negatives: licence names outside the families above, and prose with similar vocabulary.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Eclipse Public License",
    "zlib License",
    "following terms",
)
HARD_NEGATIVE_TEXTS = (
    "The museum is open to the general public free of charge",
    "You need a license to drive",
    "All seats are reserved, and human rights apply to all",
    "The Apache server and the GNU compiler run on BSD",
    "She studied creative writing at MIT",
    "The House of Commons gave written permission",
    "Mozilla released version 2.0 of its software",
)


def generate_notice_examples(variants_per_text: int = 3) -> list[tuple[str, str]]:
    """Generate (paragraph, family) examples for every licence and sentence template combination.

    Each variant appends a different number of random noise words. The unknown class consists of
    other licences, hard negative prose and noise-only examples.
    """
    rng = Random(0)
    labelled_names = [
        (name, family) for family, names in TEMPLATES.items() for name in names
    ]
    labelled_names += [(name, UNKNOWN) for name in OTHER_LICENSE_NAMES]
    examples = [
        (template.format(name), family)
        for name, family in labelled_names
        for template in SENTENCE_TEMPLATES
    ]
    examples += [
        (text, UNKNOWN) for text in HARD_NEGATIVE_TEXTS for _ in SENTENCE_TEMPLATES
    ]
    words = sorted(
        {word for text, _ in examples for word in text.replace("-", " ").split()}
    )
    examples += [(word, UNKNOWN) for word in words]
    return [
        (" and so ".join([text, *rng.sample(words, num_noise_words)]), family)
        for text, family in examples
        for num_noise_words in range(variants_per_text)
    ]
