"""Default word lists. Every operator that uses one also accepts a custom list as an argument."""

# The most common function words in four languages: articles, prepositions, conjunctions, pronouns and auxiliaries.
_ENGLISH = """a about all an and are as at be been but by can for from had has have he her his i if in into is it its
not of on or she so that the their there they this to was we were when which who will with would you"""
_GERMAN = """aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in
ist mit nach nicht noch oder sich sie sind über um und von war werden wie wir wird zu zum zur"""
_FRENCH = """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus
pour que qui sa se ses son sont sur un une vous"""
_SPANISH = """a al como con de del el ella en entre es esta este fue ha la las le lo los más me no o para pero por que
se si sin sobre son su sus un una y ya"""
STOP_WORDS = frozenset(f"{_ENGLISH} {_GERMAN} {_FRENCH} {_SPANISH}".split())

# Abusive English terms. Some also have harmless uses, so a single match is a weak signal.
ABUSIVE_WORDS = frozenset(
    """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless""".split()
)
