"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and share this contract:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Except in filtering operators, each input row produces one output
  row, so empty input produces an empty result with the usual schema.
- Additional columns never cause name conflicts. Operators that return the documents pass them
  through, except that an output column overwrites an input column of the same name.
"""

from fleetfold.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
