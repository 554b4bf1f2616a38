"""DataFrame transformations, independent of where their input is stored.

Common schemas:

postings
    ``id, posting_type, accepted_answer, parent_id, score, tag``; ids may be duplicated.
points
    ``qid, lang_index, y``: one row per answered question in a listed language, where ``y`` is its
    highest answer score. The x coordinate is ``lang_index`` times the spread of the model in use.
cells
    ``lang_index, y, weight``: point counts grouped by ``lang_index`` and ``y``.
labelled points or cells
    The above plus ``model_name, slot, x, dx, dy``: the nearest centre and the offset from it.
"""
