-- Every usable shopper's best class under the newest classifier.
-- uses: predictions_by_revision
SELECT * EXCLUDE (revision, is_newest) FROM predictions_by_revision WHERE is_newest
