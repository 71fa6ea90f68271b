"""Names in a form that leaves out how they were typed: case, accents and spacing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column) -> Column:
    """``name`` decomposed (NFD) without nonspacing marks, in lower case, without outer spaces and with single inner ones.

    Spark has no Unicode decomposition, so Python folds whole Arrow batches; give it distinct names.  NULL stays NULL.
    """
    import pandas as pd  # PySpark needs the types of the function below, not their names

    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        import re
        import unicodedata

        spaces = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

        def fold(text):
            if text is None:
                return None
            letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
            return spaces.sub(" ", letters.lower()).strip(" ")

        return names.map(fold, na_action="ignore")

    return folded(name)
