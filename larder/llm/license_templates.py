"""Wording of common licences and licence notices, with markup for what may vary.

``[...]`` is optional wording and ``{n}`` stands for up to n words of any kind, such as
a name or a list mark.  Case and punctuation don't count.  A template begins with two
words that always stand there.  A label may have several templates.
"""

WARRANTY_OF_BSD = """
This software is provided by {12} "as is" and any express or implied warranties, including, but not limited to, the
implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall {12} be
liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited
to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however
caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.
"""

CONDITIONS_OF_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {1} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. {1} Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

TEMPLATES = [
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of the
Software. The software is provided "as is", without warranty of any kind, express or implied, including but not limited
to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall {12} be
liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from,
out of or in connection with the software or the use or other dealings in the software.
"""),
    ("isc", """
Permission to use, copy, modify, [and] [or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and {12} disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness. In no event shall {12} be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of this software.
"""),
    ("bsd-2-clause", CONDITIONS_OF_BSD + WARRANTY_OF_BSD),
    ("bsd-3-clause", CONDITIONS_OF_BSD + """
{1} Neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
""" + WARRANTY_OF_BSD),
    ("apache-2.0", "Apache License [,] Version 2.0"),
    ("apache-2.0", "Apache 2.0 license"),
    ("gpl-2.0", "General Public License [as published by the Free Software Foundation] [;] [either] version 2"),
    ("gpl-3.0", "General Public License [as published by the Free Software Foundation] [;] [either] version 3"),
    ("lgpl", "Lesser General Public License"),
    ("agpl", "Affero General Public License"),
    ("mpl-2.0", "Mozilla Public License [,] [v.] [version] 2.0"),
    ("cc-by", "CC BY [4.0]"),
    ("cc-by-sa", "CC BY-SA [4.0]"),
    ("cc-by-nc", "CC BY-NC [4.0]"),
    ("cc-by-nc-sa", "CC BY-NC-SA [4.0]"),
    ("cc-by-nc-nd", "CC BY-NC-ND [4.0]"),
    ("cc-by", "Creative Commons Attribution [4.0] [International] License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike [4.0] [International] License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial [4.0] [International] License"),
]
