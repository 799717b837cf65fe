SELECT *
FROM shoppers
