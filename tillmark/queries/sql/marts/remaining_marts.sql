-- Control figures of the marts when they are rebuilt without the lapsed customers' cards.
-- let cards = remaining_cards
SELECT * FROM materialize_marts
