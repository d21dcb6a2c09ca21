"""Shared pieces of the DuckDB SQL kept beside the jobs to state what they return.

The SQL runs over views named after the tables. These fragments are common table
expressions: distinct manifests, the categorical modes, the median age and the cleaned rows.
"""

# Distinct rows of both manifests and their union with a source column.
DISTINCT_MANIFESTS = """
lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest),
unl AS (SELECT DISTINCT ON (PassengerId) * FROM manifest_blind),
both_rows AS (
  SELECT *, 'labelled' AS source FROM lab
  UNION ALL BY NAME
  SELECT *, 'unlabelled' AS source FROM unl
)"""

# Mode of each categorical column over distinct labelled rows: most rows, then smallest text.
MODES = """
cat_counts AS (
  SELECT 'HomePlanet' AS column_name, HomePlanet AS value, count(*) AS n FROM lab WHERE HomePlanet IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'CryoSleep', CAST(CryoSleep AS VARCHAR), count(*) FROM lab WHERE CryoSleep IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'Destination', Destination, count(*) FROM lab WHERE Destination IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'VIP', CAST(VIP AS VARCHAR), count(*) FROM lab WHERE VIP IS NOT NULL GROUP BY 2
),
modes AS (
  SELECT column_name, value AS mode, n AS passengers FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn FROM cat_counts
  ) WHERE rn = 1
)"""

# Exact median of non-missing labelled ages.
AGE_MEDIAN = """
age_median AS (SELECT median(CASE WHEN isnan(Age) THEN NULL ELSE Age END) AS m FROM lab)"""


def mode_of(column: str, boolean: bool = False) -> str:
    text = f"(SELECT mode FROM modes WHERE column_name = '{column}')"
    return f"({text} = 'true')" if boolean else text


def spend_filled(column: str) -> str:
    return f"COALESCE(CASE WHEN isnan({column}) THEN NULL ELSE {column} END, 0.0)"


IMPUTED_AGE = "COALESCE(CASE WHEN isnan(Age) THEN NULL ELSE Age END, (SELECT m FROM age_median))"

AGE_GROUP = f"""CASE WHEN {IMPUTED_AGE} <= 12 THEN 0 WHEN {IMPUTED_AGE} <= 25 THEN 1
       WHEN {IMPUTED_AGE} <= 60 THEN 2 ELSE 3 END"""

# The ten cleaned features of both manifests, one row per distinct passenger.
CLEANED = f"""
cleaned AS (
  SELECT PassengerId, source,
    ln(1 + {spend_filled('RoomService')}) AS RoomService,
    ln(1 + {spend_filled('FoodCourt')}) AS FoodCourt,
    ln(1 + {spend_filled('ShoppingMall')}) AS ShoppingMall,
    ln(1 + {spend_filled('Spa')}) AS Spa,
    ln(1 + {spend_filled('VRDeck')}) AS VRDeck,
    CAST({AGE_GROUP} AS INTEGER) AS AgeGroup,
    COALESCE(HomePlanet, {mode_of('HomePlanet')}) AS HomePlanet,
    COALESCE(CryoSleep, {mode_of('CryoSleep', True)}) AS CryoSleep,
    COALESCE(Destination, {mode_of('Destination')}) AS Destination,
    COALESCE(VIP, {mode_of('VIP', True)}) AS VIP,
    CAST(Transported AS INTEGER) AS Transported
  FROM both_rows
)"""

# Stratified 20% holdout with seed 42, as a 'split' column of the distinct labelled rows.
SPLIT = """
split_base AS (SELECT PassengerId, CAST(Transported AS INTEGER) AS label, md5('split:42:' || PassengerId) AS h FROM lab),
split_sizes AS (SELECT label, count(*) AS nc FROM split_base GROUP BY label),
split_total AS (SELECT sum(nc) AS n, (sum(nc) + 4) // 5 AS v FROM split_sizes),
split_floor AS (
  SELECT label, nc, (nc * v) // n AS q, (nc * v) % n AS r FROM split_sizes, split_total
),
split_quota AS (
  SELECT label, q + CASE WHEN row_number() OVER (ORDER BY r DESC, label ASC)
      <= (SELECT v FROM split_total) - (SELECT sum(q) FROM split_floor) THEN 1 ELSE 0 END AS quota
  FROM split_floor
),
split AS (
  SELECT b.PassengerId, b.label,
    CASE WHEN row_number() OVER (PARTITION BY b.label ORDER BY b.h, b.PassengerId) <= quota
         THEN 'validation' ELSE 'train' END AS split
  FROM split_base b JOIN split_quota USING (label)
)"""

# Five folds of the training split, seed 42.
FOLDS = """
fold_base AS (SELECT PassengerId, label, md5('fold:42:' || PassengerId) AS h FROM split WHERE split = 'train'),
folds AS (
  SELECT PassengerId, label, CAST((row_number() OVER (ORDER BY label, h, PassengerId) - 1) % 5 AS INTEGER) AS fold
  FROM fold_base
)"""
