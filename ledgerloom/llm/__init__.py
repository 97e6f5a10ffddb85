"""Operators that turn a web crawl into language model training data. The rest of ledgerloom does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each row is a separate document, even if its id
is null or duplicated, and null text is treated as empty. Reports ignore all other columns; functions that return
documents pass them through, regardless of their names.
"""

from ledgerloom.scale.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
