"""Words that identifiers in source code are often made of."""

WORDS = """
about accept account active address after agent alias all alpha amount anchor answer apply area array assign attach
audio auto back band base batch begin between bit block body border bound branch bridge browser build button cache
call cancel card catalog cell chain channel chart child circle clean click clock close code color command common
compare component condition confirm constant container context convert copy correct country cover cross cursor cycle
dark date debug default delay deliver depth design detect dialog direct discount distance document double download
drive duration each edge effect email enable end enter entry error estimate every example exchange exist expand expire
export extend factor false fast feed field file filter find first flag float focus follow force form forward frame
frequency from full future gateway generate global grant gray green group guard guide handle hard have health heavy
hello hidden history home host house icon ignore import include index inherit inner insert install integer interface
interval invalid invoice item join jump kernel keyboard know lambda language last launch layout learn left letter
library life limit link listen live local location log long loop machine mail make manual map mark mask match maximum
media memory merge method middle minute missing mode module monitor more mouse multiple name near negative network
next node normal nothing null object offer offset only operator orange origin outer over package pair paper parent
part partner pass patch pattern payment percent period person photo physical pixel plain platform please point pool
port positive power prepare press previous primary priority problem product program project protocol proxy publish
purchase push quantity question quick quote random rank ratio read real receive record redirect reference region
regular release remote render replace report require resize resource restore resume reverse right role rotate route
rule safe same save scan schema scope screen scroll season section select send sentence series service setting shadow
share shift shop should side signal simple size sleep slide small smooth socket sort source special split stack stage
star state station step stop store stream strict strong style submit suffix support symbol syntax table task template
term text that theme there thing thread through ticket title token topic touch track traffic transaction transform
transport tree true type undo unique universe unlock update upload usage utility value vector verify vertical video
virtual visit volume walk want watch wave week welcome wheel where while whole will wire without work wrap year young
zero
""".split()
