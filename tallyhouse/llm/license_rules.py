"""License detection rules, in priority order.

Each line has a label, a keyword that every match contains as a whole word, and a regular expression. Patterns run
against normalized text (lowercase words separated by single spaces, without ASCII punctuation), so "GPL-2.0" becomes
"gpl 2 0". They match whole words only.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# SPDX identifiers and license URLs.
_IDENTIFIER_RULES = r"""
mit                 spdx             spdx license identifier mit
mit-0               spdx             spdx license identifier mit 0
apache-2            spdx             spdx license identifier apache 2 0
bsd-2-clause        spdx             spdx license identifier bsd 2 clause
bsd-3-clause        spdx             spdx license identifier bsd 3 clause
gpl-2               spdx             spdx license identifier gpl 2 0( only| or later)?
gpl-3               spdx             spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1            spdx             spdx license identifier lgpl 2 1( only| or later)?
lgpl-3              spdx             spdx license identifier lgpl 3 0( only| or later)?
agpl-3              spdx             spdx license identifier agpl 3 0( only| or later)?
mpl-2               spdx             spdx license identifier mpl 2 0
isc                 spdx             spdx license identifier isc
zlib                spdx             spdx license identifier zlib
boost-1             spdx             spdx license identifier bsl 1 0
unlicense           spdx             spdx license identifier unlicense
apache-2            apache           apache org licenses license 2 0
apache-1.1          apache           apache org licenses license 1 1
mit                 opensource       opensource org licenses? mit( license)?
bsd-2-clause        opensource       opensource org licenses? bsd 2 clause
bsd-3-clause        opensource       opensource org licenses? bsd 3 clause
isc                 opensource       opensource org licenses? isc
gpl-2               gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3               gnu              gnu org licenses gpl 3 0
lgpl-2.1            gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3              gnu              gnu org licenses lgpl 3 0
agpl-3              gnu              gnu org licenses agpl( 3 0)?
gfdl                gnu              gnu org (licenses|copyleft) fdl
mpl-2               mozilla          mozilla org (en us )?mpl 2 0
epl-1               eclipse          eclipse org legal epl v10
epl-2               eclipse          eclipse org legal epl (2 0|v20)
boost-1             boost            boost org license 1 0
cc-by-nc-nd         creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa         creativecommons  creativecommons org licenses by nc sa
cc-by-nc            creativecommons  creativecommons org licenses by nc
cc-by-nd            creativecommons  creativecommons org licenses by nd
cc-by-sa            creativecommons  creativecommons org licenses by sa
cc-by               creativecommons  creativecommons org licenses by
cc0                 creativecommons  creativecommons org publicdomain zero
public-domain       creativecommons  creativecommons org (publicdomain mark|licenses publicdomain)
odbl                opendatacommons  opendatacommons org licenses odbl
odc-by              opendatacommons  opendatacommons org licenses by
pddl                opendatacommons  opendatacommons org licenses pddl
ofl                 sil              scripts sil org ofl
unlicense           unlicense        unlicense org
wtfpl               wtfpl            wtfpl net
php                 php              php net license( 3 01?)?
lppl                lppl             latex project org lppl
ogl-uk              nationalarchives nationalarchives gov uk doc open government licence
"""

# Clauses specific to one license's text or standard notice.
_CLAUSE_RULES = r"""
mit                 hereby           permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial      shall be included in all copies or substantial portions of the software
ofl                 font             permission is hereby granted free of charge (\S+ ){6}of the font software
unicode             unicode          permission is hereby granted free of charge (\S+ ){6}of (the )?unicode data files
boost-1             hereby           permission is hereby granted free of charge to any person or organization
x11                 consortium       name of the x consortium shall not be used in advertising
ncsa                deal             to deal with the software without restriction
isc                 fee              for any purpose with or without fee is hereby granted provided that
0bsd                fee              for any purpose with or without fee is hereby granted the software is provided
postgresql          fee              without fee and without a written agreement is hereby granted
hpnd                fee              and its documentation for any purpose and without fee is hereby granted
bsd-4-clause        advertising      all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent           no express or implied licenses to any party s patent rights are granted
bsd-3-clause        endorse          neither the names? of (\S+ ){1,20}?may be used to endorse or promote products
bsd                 redistribution   redistribution and use in source and binary forms with or without modification
apache-2            apache           licensed under the apache license version 2 0
apache-2            asf              licensed to the apache software foundation asf under one or more
apache-1.1          apache           includes software developed by the apache software foundation
gpl-1               general          gnu general public license as published by (\S+ ){4,5}version 1
gpl-2               general          gnu general public license as published by (\S+ ){4,5}version 2
gpl-3               general          gnu general public license as published by (\S+ ){4,5}version 3
lgpl-2              library          gnu library general public license as published by (\S+ ){4,5}version 2
lgpl-2.1            lesser           gnu lesser general public license as published by (\S+ ){4,5}version 2 1
lgpl-3              lesser           gnu lesser general public license as published by (\S+ ){4,5}version 3
agpl-3              affero           gnu affero general public license as published by (\S+ ){4,5}version 3
gfdl                invariant        with no invariant sections (with )?no front cover texts
fsfap               royalty          are permitted in any medium without royalty provided the copyright notice
fsful               unlimited        gives unlimited permission to copy (and or distribute|distribute and modify) it
classpath-exception independent      give you permission to link this library with independent modules
gcc-exception       gcc              gcc runtime library exception
llvm-exception      llvm             (with llvm exceptions?|llvm exceptions to the apache 2 0 license)
mpl-2               mpl              if a copy of the mpl was not distributed with this file
cddl                cddl             cddl header (start|end)
zlib                misrepresented   the origin of this software must not be misrepresented
unlicense           unencumbered     this is free and unencumbered software released into the public domain
cc0                 waived           ha(s|ve) waived all copyright and related or neighbou?ring rights
openssl             openssl          software developed by the openssl project for use in the openssl toolkit
json                evil             the software shall be used for good not evil
beerware            beer             you can buy (me|us) a beer in return
sqlite-blessing     blessing         in place of a legal notice here is a blessing
perl                perl             under the same terms as (the )?perl( 5)?( programming language system)? itself
ruby                ruby             under the same terms as ruby( itself)?
vim                 charityware      vim is charityware
ijg                 jpeg             based in part on the work of the independent jpeg group
us-government-work  government       (is a )?work of the (united states|u s|us)( federal)? government
"""

# License names with a version, and names of licenses that have only one version.
_NAME_RULES = r"""
mit-0               mit              mit (no attribution|0 licen[cs]e)
mit                 mit              (under (the terms of )?(the |an? )?)?mit( style| x11)? licen[cs]ed?
mit                 mit              (licen[cs]e|licen[cs]ed under( the)?) mit
mit                 mit              (unter der mit lizenz|licencia mit|licenza mit|licença mit)
mit                 expat            expat licen[cs]e
apache-2            apache           apache (software |public )?licen[cs]e (version |v ?)?2( 0)?
apache-2            apache           (apache v?2( 0)? (licen[cs]ed?|lizenz)|(licen[cs]e|licencia|under) apache v?2( 0)?)
apache-1.1          apache           apache (software )?licen[cs]e (version |v ?)?1 1
apache-1            apache           apache (software )?licen[cs]e (version |v ?)?1 0
bsd-4-clause        bsd              (bsd (4|four) clause|(4|four) clause bsd|original bsd)( licen[cs]e)?
bsd-3-clause        bsd              (bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?
bsd-3-clause        bsd              (new|modified|revised) bsd licen[cs]e
bsd-2-clause        bsd              (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( licen[cs]e)?
bsd-2-clause        freebsd          freebsd licen[cs]e
0bsd                bsd              (bsd zero clause|zero clause bsd)( licen[cs]e)?
0bsd                0bsd             0bsd
agpl-3              affero           (gnu )?affero (general public licen[cs]e|gpl) (agpl )?(version |v ?)?3( 0)?
agpl-1              affero           affero general public licen[cs]e (version |v ?)?1( 0)?
agpl-3              agpl             (gnu )?agpl (version |v ?)?3( 0)?
agpl-3              agplv3           (gnu )?agplv3
lgpl-3              lesser           (gnu )?lesser general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?
lgpl-2.1            lesser           (gnu )?lesser general public licen[cs]e (lgpl )?(version |v ?)?2 1
lgpl-2              library          (gnu )?library general public licen[cs]e (version |v ?)?2( 0)?
lgpl-3              lgpl             (gnu )?lgpl (version |v ?)?3( 0)?
lgpl-2.1            lgpl             (gnu )?lgpl (version |v ?)?2 1
lgpl-2              lgpl             (gnu )?lgpl (version |v ?)?2( 0)?
lgpl-3              lgplv3           (gnu )?lgplv3
lgpl-2.1            lgplv2           (gnu )?lgplv2 1
lgpl-2              lgplv2           (gnu )?lgplv2
gpl-3               general          (gnu )?general public licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-2               general          (gnu )?general public licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-1               general          (gnu )?general public licen[cs]e (gpl )?(version |v ?)?1( 0)?
gpl-3               general          version 3 of the gnu general public licen[cs]e
gpl-2               general          version 2 of the gnu general public licen[cs]e
gpl-3               gpl              (gnu )?gpl (version |v ?)?3( 0)?
gpl-2               gpl              (gnu )?gpl (version |v ?)?2( 0)?
gpl-3               gplv3            (gnu )?gplv3
gpl-2               gplv2            (gnu )?gplv2
gfdl-1.3            documentation    (gnu )?free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.2            documentation    (gnu )?free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.1            documentation    (gnu )?free documentation licen[cs]e (version |v ?)?1 1
mpl-2               mozilla          mozilla public licen[cs]e (mpl )?(version |v ?)?2( 0)?
mpl-1.1             mozilla          mozilla public licen[cs]e (mpl )?(version |v ?)?1 1
mpl-2               mpl              mpl (version |v ?)?2( 0)?
mpl-1.1             mpl              mpl (version |v ?)?1 1
npl                 netscape         netscape public licen[cs]e
epl-2               eclipse          eclipse public licen[cs]e (epl )?(version |v ?)?2( 0)?
epl-1               eclipse          eclipse public licen[cs]e (epl )?(version |v ?)?1( 0)?
epl-2               epl              epl v?2 0
epl-1               epl              epl v?1 0
edl                 eclipse          eclipse distribution licen[cs]e
cpl                 common           common public licen[cs]e
cpal                common           common public attribution licen[cs]e
cddl                common           common development and distribution licen[cs]e
cddl                cddl             cddl (licen[cs]e|(version |v ?)?1 [01])
ipl                 ibm              ibm public licen[cs]e
eupl                european         european union public licen[cs]e
eupl                eupl             (under the eupl|eupl (version |v ?)?1 [012])
cecill-b            cecill           (licence )?cecill b
cecill-c            cecill           (licence )?cecill c
cecill              cecill           (licence cecill|cecill (licen[cs]e|v?2( [01])?))
artistic-2          artistic         artistic (licen[cs]e (version |v ?)?2( 0)?|2 0)
artistic-1          artistic         artistic (licen[cs]e (version |v ?)?1( 0)?|1 0)
afl                 academic         academic free licen[cs]e
osl                 software         open software licen[cs]e
ecl                 educational      educational community licen[cs]e
isc                 isc              (isc licen[cs]ed?|licen[cs]e isc)
zlib                zlib             zlib( libpng)? licen[cs]e
libpng              libpng           libpng licen[cs]e
boost-1             boost            boost software licen[cs]e
psf                 python           python software foundation licen[cs]e
psf                 psf              psf licen[cs]e( agreement)?
php                 php              php licen[cs]e
zend                zend             zend (engine )?licen[cs]e
ruby                ruby             ruby( s)? licen[cs]e
postgresql          postgresql       postgresql licen[cs]e
openssl             openssl          openssl licen[cs]e
openldap            openldap         openldap public licen[cs]e
ncsa                ncsa             (illinois )?ncsa (open source )?licen[cs]e
x11                 x11              x11 licen[cs]e
curl                curl             curl licen[cs]e
icu                 icu              icu licen[cs]e
unicode             unicode          unicode (inc )?licen[cs]e( agreement| v3)?
w3c                 w3c              w3c (software|document)( and document)?( notice and)? licen[cs]e
ms-pl               microsoft        microsoft public licen[cs]e
ms-rl               microsoft        microsoft reciprocal licen[cs]e
apsl                apple            apple public source licen[cs]e
upl                 permissive       universal permissive licen[cs]e
spl                 sun              sun public licen[cs]e
sissl               sun              sun industry standards source licen[cs]e
qpl                 public           q public licen[cs]e
rpl                 reciprocal       reciprocal public licen[cs]e
nasa                nasa             nasa open source agreement
zpl                 zope             zope public licen[cs]e
sleepycat           sleepycat        sleepycat (public )?licen[cs]e
lppl                latex            latex project public licen[cs]e
ftl                 freetype         freetype (project )?licen[cs]e
imagemagick         imagemagick      imagemagick licen[cs]e
erlang              erlang           erlang public licen[cs]e
lucent              lucent           lucent public licen[cs]e
mulan-psl           mulan            mulan (psl|permissive software licen[cs]e)
blue-oak            oak              blue oak model licen[cs]e
hippocratic         hippocratic      hippocratic licen[cs]e
wtfpl               wtfpl            wtfpl
beerware            ware             beer ware licen[cs]e
unlicense           unlicense        (the|under|licen[cs]e) unlicense
ofl                 font             (sil )?open font licen[cs]e
ofl                 ofl              (sil ofl|ofl 1 1)
ubuntu-font         ubuntu           ubuntu font licen[cs]e
ipa-font            ipa              ipa font licen[cs]e
sspl                server           server side public licen[cs]e
busl                business         business source licen[cs]e
busl                busl             busl 1 1
elastic             elastic          elastic licen[cs]e
fsl                 functional       functional source licen[cs]e
commons-clause      commons          commons clause( licen[cs]e condition)?
polyform-nc         polyform         polyform non ?commercial
polyform-shield     polyform         polyform shield
polyform-strict     polyform         polyform strict
open-rail           rail             (creativeml |bigscience |bigcode )?open rail( m)?
open-rail           openrail         (creativeml |bigscience |bigcode )?openrail( m)?
cc-by-nc-nd         cc               cc by (nc nd|nd nc)
cc-by-nc-sa         cc               cc by nc sa
cc-by-nc            cc               cc by nc
cc-by-nd            cc               cc by nd
cc-by-sa            cc               cc by sa
cc-by               cc               cc by ([1-4] [05]|licen[cs]e)
cc-by-nc-nd         attribution      (creative commons )?attribution non ?commercial no ?deriv(s|atives?)( works)?
cc-by-nc-sa         attribution      (creative commons )?attribution non ?commercial share ?alike
cc-by-nc            attribution      (creative commons )?attribution non ?commercial
cc-by-nd            attribution      (creative commons )?attribution no ?deriv(s|atives?)( works)?
cc-by-sa            attribution      (creative commons )?attribution share ?alike
cc-by-nc            commerciale      (creative commons )?(attribution|paternité) pas d.utilisation commerciale
cc-by-sa            partage          (creative commons )?(attribution|paternité) partage dans les mêmes conditions
cc-by-nc            namensnennung    (creative commons )?namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa            namensnennung    (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            atribución       (creative commons )?atribución no ?comercial
cc-by-sa            atribución       (creative commons )?atribución compartir ?igual
cc-by               commons          creative commons (attribution|namensnennung|atribución|reconocimiento|paternité)
cc0                 cc0              (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
cc0                 commons          creative commons zero
odbl                database         (open data commons )?open database licen[cs]e
odbl                odbl             odbl
odc-by              commons          open data commons attribution licen[cs]e
odc-by              odc              odc by
pddl                dedication       public domain dedication (and )?licen[cs]e
cdla-permissive     permissive       (cdla|community data licen[cs]e agreement) permissive
cdla-sharing        sharing          (cdla|community data licen[cs]e agreement) sharing
ogl-canada          canada           open government licen[cs]e canada
ogl-uk              government       open government licen[cs]e
etalab              ouverte          licence ouverte
dl-de               datenlizenz      datenlizenz deutschland
free-art            art              (free art licen[cs]e|licence art libre)
opl                 publication      open publication licen[cs]e
"""

# Unversioned license families and general rights statements.
_MENTION_RULES = r"""
agpl                affero           (gnu )?affero (general public licen[cs]e|gpl)
agpl                agpl             (gnu )?agpl
lgpl                general          (gnu )?(lesser|library) general public licen[cs]e
lgpl                lgpl             (gnu )?lgpl
gpl                 gnu              gnu (general )?public licen[cs]e
gpl                 gnu              (licence publique générale|licencia pública general( de)?) gnu
gpl                 gpl              (gnu gpl|under (the )?gpl(?! (version |v ?)?[23] )|gpl licen[cs]ed?)
gfdl                documentation    (gnu )?free documentation licen[cs]e
gfdl                gfdl             gfdl
apache              apache           apache (software )?licen[cs]ed?
bsd                 bsd              bsd( style| like)? licen[cs]ed?
mpl                 mozilla          mozilla public licen[cs]e
epl                 eclipse          eclipse public licen[cs]e
artistic            artistic         (perl|under the) artistic licen[cs]e
creative-commons    commons          creative commons
creative-commons    reserved         some rights reserved
public-domain       domain           (released|placed|dedicated|put) (in|into|to) the public domain
public-domain       domain           (work|file|code|software|text|image) is in the public domain
public-domain       gemeinfrei       (ist|sind) gemeinfrei
public-domain       domaine          (est|placée?) dans le domaine public
public-domain       dominio          (es de|está en el) dominio público
all-rights-reserved reserved         all rights (are )?reserved
all-rights-reserved droits           tous (les )?droits r[éÉe]serv[éÉe]s
all-rights-reserved vorbehalten      alle rechte vorbehalten
all-rights-reserved derechos         (todos los derechos reservados|reservados todos los derechos)
all-rights-reserved diritti          tutti i diritti (sono )?riservati
all-rights-reserved direitos         todos os direitos reservados
all-rights-reserved voorbehouden     alle rechten voorbehouden
proprietary         confidential     (proprietary and confidential|confidential and proprietary)
proprietary         prohibited       unauthori[sz]ed (copying|reproduction|distribution) (\S+ ){0,10}?prohibited
proprietary         reproduced       no part of this (\S+ ){1,3}may be reproduced
eula                agreement        end user licen[cs]e agreement
non-commercial      only             for (personal (and )?)?non ?commercial (use|purposes) only
research-only       research         for (academic )?research (use|purposes) only
no-ai-training      train            (may|must) not be used to train (\S+ ){0,3}?(ai|artificial intelligence|models?)
no-text-mining      mining           rights (\S+ ){0,5}?text and data mining (\S+ ){0,5}?reserved
"""

RULES = [
    LicenseRule(*line.split(maxsplit=2), confidence)
    for lines, confidence in (
        (_IDENTIFIER_RULES, 1.0),
        (_CLAUSE_RULES, 0.95),
        (_NAME_RULES, 0.9),
        (_MENTION_RULES, 0.6),
    )
    for line in lines.strip().splitlines()
]
